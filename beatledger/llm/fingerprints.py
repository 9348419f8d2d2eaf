"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of paragraph digests.
Each digest is added to three cells, which hold a count, the XOR of their digests and the XOR of their checksums.
Subtracting two tables cancels all shared paragraphs. A pure cell, one with a single digest left, yields that
digest, and peeling it from its other cells exposes more pure cells. If peeling stalls, both tables are rebuilt
at four times the size.

Each line is a paragraph. Long lines are split further at sentence boundaries, so text without line breaks still
has many paragraphs and an edit only affects nearby ones.

Everything runs as row-level Spark SQL expressions, with no Python UDFs or shuffles. Tables are stored sparsely,
as sorted arrays of non-empty cells, so cost scales with paragraph count rather than table size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.corpus import to_valid_text, unwrap

# Cells per hash function. With 8, a fingerprint usually resolves up to a dozen differences.
WIDTH = 8
# After this many characters, a paragraph ends at the next sentence boundary.
PARAGRAPH_CHARS = 300
SENTENCE_ENDS = ".!?。"

_PARAGRAPH = rf"[^ \r\n][^\r\n]{{0,{PARAGRAPH_CHARS - 1}}}+[^{SENTENCE_ENDS}\r\n]*[{SENTENCE_ENDS}]?"
_NUM_HASHES = 3
_GROWTH_FACTOR = 4
# The table in the final retry has far more cells than any text can have paragraphs.
_MAX_RETRIES = 18
_PEELING_ROUNDS = 32
_CELL_SCHEMA = "struct<cell: long, count: int, digests: long, checks: long>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 63-bit paragraph digests, ignoring surrounding spaces and blank lines."""
    paragraphs = F.regexp_extract_all(text, F.lit(_PARAGRAPH), 0)
    return F.array_distinct(
        F.transform(
            paragraphs, lambda para: F.shiftrightunsigned(F.xxhash64(F.rtrim(para)), 1)
        )
    )


def fingerprint(text: Column, width: int = WIDTH) -> Column:
    """Return a text's IBLT as a bounded-length string. Equal paragraph sets give equal fingerprints."""
    return _encode_fingerprint(paragraph_digests(F.coalesce(text, F.lit(""))), width)


def subtract_fingerprints(old: Column, new: Column, width: int = WIDTH) -> Column:
    """Diff two fingerprints, returning the ``removed`` and ``added`` digests and whether the diff is ``complete``."""
    return _peel(
        _subtract(_decode_fingerprint(old), _decode_fingerprint(new)),
        F.lit(width).cast("long"),
    )


def compare_versions(
    df: DataFrame, text_col: str, versions: dict[str, str], width: int = WIDTH
) -> DataFrame:
    """Add the ``fingerprint`` of ``text_col`` and compare it with other versions in the same row.

    ``versions`` maps names to text columns. Each adds ``<name>_fingerprint`` and a ``<name>_changes`` struct with
    the sorted ``removed`` and ``added`` digests, the final ``table_width``, and ``likeness``, the Jaccard
    similarity of the paragraph sets (1 if both are empty). Each text is scanned once, regardless of retries.

    Null text is treated as empty, long text is not truncated, and duplicate paragraphs count once.
    Rows are processed independently, so duplicate rows are preserved and empty input gives empty output. Other
    columns pass through unless an output column overwrites them.
    """
    text_cols = [text_col, *versions.values()]
    digests = {
        f"text{index}": paragraph_digests(to_valid_text(column))
        for index, column in enumerate(text_cols)
    }
    work_df = df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in digests.items()],
    )
    work_df = work_df.withColumns(
        {f"{name}_print": _encode_fingerprint(F.col(name), width) for name in digests}
    )
    old, *version_cols = digests
    result_cols = {"fingerprint": F.col(f"{old}_print")}
    for name, new in zip(versions, version_cols):
        diff = f"{new}_found"
        work_df = work_df.withColumn(
            diff,
            subtract_fingerprints(F.col(f"{old}_print"), F.col(f"{new}_print"), width),
        )
        work_df = work_df.withColumn(
            diff, _retry_with_larger_table(F.col(diff), F.col(old), F.col(new))
        )
        result_cols[f"{name}_fingerprint"] = F.col(f"{new}_print")
        result_cols[f"{name}_changes"] = _describe_changes(F.col(diff), F.size(old))
    return unwrap(work_df, "row", result_cols)


def _retry_with_larger_table(diff: Column, old: Column, new: Column) -> Column:
    """Rebuild and peel the difference table (old minus new digests) at larger widths until the diff is complete."""

    def retry(acc: Column, _: Column) -> Column:
        width = acc["table_width"] * _GROWTH_FACTOR
        diff_table = _sum_cells(
            F.concat(
                _build_cell_updates(old, width, 1), _build_cell_updates(new, width, -1)
            )
        )
        return F.when(acc["complete"], acc).otherwise(_peel(diff_table, width))

    return F.aggregate(F.array_repeat(F.lit(0), _MAX_RETRIES), diff, retry)


def _describe_changes(diff: Column, old_count: Column) -> Column:
    similarity = F.try_divide(
        old_count - F.size(diff["removed"]), old_count + F.size(diff["added"])
    )
    fields = [diff[name].alias(name) for name in ("removed", "added", "table_width")]
    changes = F.struct(*fields, F.coalesce(similarity, F.lit(1.0)).alias("likeness"))
    return F.when(diff["complete"], changes).otherwise(
        F.raise_error("no table was large enough to be peeled")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cell(cell_id: Column, count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        cell_id.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 16)


def _build_cell_updates(digests: Column, width: Column, sign: int) -> Column:
    """Build the cell updates that insert (1) or delete (-1) digests. Each hash function has its own cell range."""

    def build_updates(digest: Column) -> Column:
        cell_ids = [
            F.pmod(F.xxhash64(digest, width + i), width) + width * i
            for i in range(_NUM_HASHES)
        ]
        return F.array(
            *[
                _cell(cell_id, F.lit(sign), digest, _checksum(digest))
                for cell_id in cell_ids
            ]
        )

    return F.flatten(F.transform(digests, build_updates))


def _build_table(digests: Column, width: Column) -> Column:
    return _sum_cells(_build_cell_updates(digests, width, 1))


def _subtract(table: Column, other: Column) -> Column:
    negated = F.transform(
        other,
        lambda cell: _cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    return _sum_cells(F.concat(table, negated))


def _sum_cells(entries: Column) -> Column:
    """Aggregate entries by cell and drop cells whose entries cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xor_sums = [acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")]
        return _cell(entry["cell"], acc["count"] + entry["count"], *xor_sums)

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                entry["cell"] == F.get(sorted_entries, index + 1)["cell"], -1
            ).otherwise(index)

        def sum_run(ends: Column, end: Column, run_index: Column) -> Column:
            indices = F.sequence(
                F.coalesce(F.get(ends, run_index - 1) + 1, F.lit(0)), end
            )
            empty_cell = F.struct(*[F.lit(0)] * 4).cast(_CELL_SCHEMA)
            return F.aggregate(
                indices,
                empty_cell,
                lambda acc, index: add_entry(acc, F.get(sorted_entries, index)),
            )

        run_ends = F.array_remove(F.transform(sorted_entries, mark_run_end), -1)
        return _let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, run_index: sum_run(ends, end, run_index)
            ),
        )

    return F.filter(
        _let(F.sort_array(entries), sum_runs),
        lambda cell: (cell["count"] != 0) | (cell["digests"] != 0),
    )


def _peel(diff_table: Column, width: Column) -> Column:
    """Recover the digests in a difference table by peeling all pure cells in each round."""

    def make_state(
        cells: Column, removed: Column, added: Column, stalled: bool
    ) -> Column:
        diff_fields = [removed.alias("removed"), added.alias("added")]
        return F.struct(
            cells.alias("cells"), *diff_fields, F.lit(stalled).alias("stuck")
        )

    def get_pure_digests(cells: Column, sign: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == _checksum(cell["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def peel_round(acc: Column, _: Column) -> Column:
        def peel_digests(digests: Column) -> Column:
            cells = _sum_cells(
                F.concat(
                    acc["cells"],
                    _build_cell_updates(digests[0], width, -1),
                    _build_cell_updates(digests[1], width, 1),
                )
            )
            peeled = make_state(
                cells,
                F.concat(acc["removed"], digests[0]),
                F.concat(acc["added"], digests[1]),
                False,
            )
            stalled = make_state(acc["cells"], acc["removed"], acc["added"], True)
            return F.when(
                F.size(digests[0]) + F.size(digests[1]) > 0, peeled
            ).otherwise(stalled)

        pure_digests = F.array(
            get_pure_digests(acc["cells"], 1), get_pure_digests(acc["cells"], -1)
        )
        return F.when(acc["stuck"], acc).otherwise(_let(pure_digests, peel_digests))

    def build_result(acc: Column) -> Column:
        diff_fields = [
            F.sort_array(acc[name]).alias(name) for name in ("removed", "added")
        ]
        return F.struct(
            *diff_fields,
            width.alias("table_width"),
            (F.size(acc["cells"]) == 0).alias("complete"),
        )

    empty_array = F.array().cast("array<long>")
    rounds = F.array_repeat(F.lit(0), _PEELING_ROUNDS)
    return F.aggregate(
        rounds,
        make_state(diff_table, empty_array, empty_array, False),
        peel_round,
        build_result,
    )


def _encode_fingerprint(digests: Column, width: int) -> Column:
    """Build the IBLT for a set of digests and serialise it as a fingerprint string."""
    cells = F.transform(
        _build_table(digests, F.lit(width).cast("long")),
        lambda cell: F.concat_ws(
            ":",
            cell["cell"],
            cell["count"],
            F.hex(cell["digests"]),
            F.hex(cell["checks"]),
        ),
    )
    return F.concat_ws(",", F.lit(f"{_NUM_HASHES}x{width}"), cells)


def _decode_fingerprint(encoded: Column) -> Column:
    """Parse a fingerprint string into an IBLT."""

    def parse_cell(fields: Column) -> Column:
        xor_sums = [F.conv(fields[index], 16, 10).cast("long") for index in (2, 3)]
        return _cell(fields[0].cast("long"), fields[1].cast("int"), *xor_sums)

    encoded_cells = F.filter(F.split(encoded, ","), lambda _, index: index > 0)
    return F.transform(
        F.transform(encoded_cells, lambda entry: F.split(entry, ":")), parse_cell
    )
