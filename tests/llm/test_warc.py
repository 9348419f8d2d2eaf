"""Tests for writing WARC archives and reading them in splits. The pages and archive corruption are synthetic."""

import gzip
import io
from datetime import UTC, datetime

import pytest

from beatledger.llm import queries, warc
from beatledger.sql_specs import build_sql_spec
from tests.comparison import Result, assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import TABLE_SCHEMAS, generate_text, add_conflicting_columns
from tests.samples import create_df


def member(payload: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read_in_ranges(
    archive: bytes, split_bytes: int, skip_damaged: bool = False
) -> list[bytes]:
    file = io.BytesIO(archive)
    starts = range(0, len(archive), split_bytes)
    ranges = (
        warc.read_range(file, len(archive), start, start + split_bytes, skip_damaged)
        for start in starts
    )
    return [record.block for records in ranges for record in records]


def test_query_matches_sql_spec(spark, corpus):
    assert_matches_sql(
        Result.of(queries.archived_pages(spark, str(corpus))),
        corpus,
        build_sql_spec("archived_pages"),
    )


@pytest.mark.parametrize("split", [1, 2, 97, 8_191, 10**9])
def test_each_record_is_read_once_for_any_split_size(draw, split):
    false_boundaries = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"not a record"),
        member(b"inner") * 3,
    ]
    payloads = [b"", draw.randbytes(20_000), *false_boundaries, b"last"]
    assert (
        read_in_ranges(
            b"".join(member(payload, level=0) for payload in payloads), split
        )
        == payloads
    )


def test_large_nested_archive_is_not_parsed_as_records(draw):
    nested_archive = b"".join(member(draw.randbytes(3_000)) for _ in range(60))
    assert read_in_ranges(
        member(nested_archive, level=0) + member(b"after"), 10_000
    ) == [nested_archive, b"after"]


@pytest.mark.parametrize("split", [500, 30_000, 10**9])
def test_corrupt_record_is_detected_for_any_split_size(draw, split):
    before, after = ([draw.randbytes(70_000) for _ in range(2)] for _ in range(2))
    archive = b"".join(
        [*map(member, before), member(b"cut short" * 9)[:-12], *map(member, after)]
    )
    with pytest.raises(ValueError, match="no valid record"):
        read_in_ranges(archive, split)
    assert read_in_ranges(archive, split, skip_damaged=True) == before + after


def test_archives_are_valid_gzip_and_round_trip_with_small_splits(
    spark, tmp_path, draw
):
    page = generate_text(draw, 400)
    output_dir = tmp_path / "a b%20"
    pages = [
        (1, "http://a/é b\r\nX: y", page),
        (2, None, page),
        (2, None, page),
        (None, "u", page),
        (3, "u", None),
    ]
    pages += [(page_id, "u", generate_text(draw, 50)) for page_id in range(4, 60)]
    pages_df = add_conflicting_columns(
        create_df(spark, TABLE_SCHEMAS["pages"], pages), "digest", "payload"
    ).coalesce(2)
    assert warc.write_warc(
        pages_df, str(output_dir), date=datetime(2024, 5, 6, tzinfo=UTC)
    ) == len(pages)

    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert content.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == len(pages)
    records_df = warc.resolve_revisits(
        warc.read_warc(spark, str(output_dir), split_bytes=700), "payload"
    )
    restored_df = records_df.selectExpr(
        "bigint(headers['page-id'])", "string(coalesce(original.payload, payload))"
    )
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        pages_df.fillna({"html": ""}), "page_id", "html"
    )
    assert collect_sorted_rows(records_df.filter("record_type = 'revisit'"), "url") == [
        ("http://a/%C3%A9%20b%0D%0AX:%20y",),
        ("u",),
    ]
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(output_dir))
