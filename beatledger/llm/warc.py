"""Writer and splittable, index-free reader for WARC 1.1 web archives with one gzip member per record.

Each read task is assigned a byte range of a file. It scans for the gzip magic bytes, validates each candidate by
decoding the record headers, and reads every record that starts in its range, even if it ends beyond it. Tasks
open files through PyArrow, so the folder must be on a file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import base64
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.llm.corpus import to_utf8_bytes, to_valid_text, unique_column_name
from beatledger.llm.staging import broadcast_if_small, staging
from beatledger.llm.tasks import map_rows
from beatledger.operators.ranking import first_per_key
from beatledger.session import get_cluster_parallelism
from beatledger.sources.storage import StoragePath

SPLIT_BYTES = 8 << 20
PAGE_ID_HEADER = "page-id"

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_VERSION = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK = 65_535
_READ_BYTES = 8_192
_BUFFER_BYTES = 1 << 20

_RECORD_SCHEMA = """
    path string, offset long, length long, record_type string, record_id string, refers_to string, url string,
    headers map<string, string>, http_headers binary, payload binary
"""


class Record(NamedTuple):
    """A WARC record and its byte range in the compressed file. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    date: datetime | None = None,
) -> int:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to an empty folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written
    as a response and the others as revisits that refer to it. Rows tied for the largest ID are all responses, and
    null IDs rank lowest. A null ``html`` becomes an empty payload, and the header for a null ID or URL is omitted.
    Spaces, control characters and non-ASCII characters in URLs are percent-encoded. Other columns are ignored,
    payloads are never truncated, and empty input produces no files.

    Each file is committed by renaming it once complete, and a retried task overwrites its own output.
    """
    spark = pages.sparkSession
    target = StoragePath(spark, folder).qualified()
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    target_uri = str(target)
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[int]]:
        if (first_row := next(rows, None)) is None:
            return
        file_system, root = _resolve_file_system(target_uri)
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as file:
            for row in chain([first_row], rows):
                file.write(
                    zlib.compress(
                        _format_record(*row, warc_date),
                        _COMPRESSION_LEVEL,
                        _GZIP_FORMAT,
                    )
                )
                record_count += 1
        file_system.move(
            temp_path, f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        )
        yield (record_count,)

    payloads = pages.select(
        F.sha1(to_utf8_bytes("html")),
        F.col("page_id").cast("long"),
        to_valid_text("url"),
        to_utf8_bytes("html"),
    )
    payloads = payloads.toDF("digest", "page_id", "url", "payload")
    large_payloads = payloads.filter(F.length("payload") >= min_revisit_bytes)
    with staging(spark) as store:
        groups = large_payloads.groupBy("digest").agg(
            F.max("page_id").alias("original"), F.count("*").alias("pages")
        )
        originals = store(groups.filter("pages > 1").drop("pages"))
        records = payloads.join(
            broadcast_if_small(originals, originals.count()), "digest", "left"
        )
        return (
            map_rows(records, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read each record in the ``*.warc.gz`` files at ``path`` exactly once, regardless of split size.

    Returns ``path``, ``offset`` and ``length`` (of the compressed member), ``record_type``, ``record_id``,
    ``refers_to`` and ``url`` (null if the header is missing), all ``headers``, and the content block split into
    ``http_headers`` (null unless it is an HTTP message) and ``payload``. An empty folder yields no rows.

    Corrupt data raises an error with the file path and byte offset. With ``skip_corrupt``, reading resumes at the
    next sequence of valid records; valid records up to 64 KiB before the corruption may also be dropped.
    """

    def read_splits(splits: Iterator[tuple]) -> Iterator[tuple]:
        for file_uri, file_size, start in splits:
            file_system, file_path = _resolve_file_system(file_uri)
            with io.BufferedReader(
                file_system.open_input_file(file_path), _BUFFER_BYTES
            ) as file:
                try:
                    for record in read_range(
                        file, file_size, start, start + split_bytes, skip_corrupt
                    ):
                        yield file_uri, *_columns(record)
                except ValueError as error:
                    raise ValueError(f"{file_uri}: {error}") from None

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").filter(
        "length > 0"
    )
    splits = files.select(
        "path",
        "length",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    return map_rows(
        splits.repartition(get_cluster_parallelism(spark)), read_splits, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to (null for other records)."""
    join_key = unique_column_name(records, "original_id")
    responses = records.filter("record_type = 'response' AND record_id IS NOT NULL")
    originals = responses.select(
        F.col("record_id").alias(join_key), F.struct(*columns).alias("original")
    )
    records = records.drop("original")
    # The null-safe join gives the originals a separate shuffle, which lets Spark split skewed partitions.
    revisits = records.filter("refers_to IS NOT NULL").join(
        first_per_key(originals, [join_key], [join_key]),
        F.col("refers_to").eqNullSafe(F.col(join_key)),
        "left",
    )
    return revisits.drop(join_key).unionByName(
        records.filter("refers_to IS NULL"), allowMissingColumns=True
    )


def read_range(
    file: BinaryIO, file_size: int, start: int, end: int, skip_corrupt: bool = False
) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, end)``."""
    end = min(end, file_size)
    position = _find_next_member(file, file_size, start, end) if start else 0
    if position is None:
        return
    while position is not None and position < end:
        if record := _decode_member(file, position):
            yield record
            position = record.end
        elif skip_corrupt:
            position = _find_next_member(file, file_size, position + 1, end)
        else:
            raise ValueError(f"no valid record at byte {position}")
    # The next split can't distinguish a corrupt first record from the middle of a record, so validate it here.
    if not skip_corrupt and not _is_member_boundary(file, file_size, position):
        raise ValueError(f"no valid record at or soon after byte {position}")


def _find_next_member(
    file: BinaryIO, file_size: int, start: int, end: int
) -> int | None:
    """Return the offset of the first gzip member boundary in ``[start, end)``, or None if there is none."""
    for chunk_start in range(start, end, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        magic_index = chunk.find(_GZIP_MAGIC)
        while magic_index >= 0:
            if _is_member_boundary(file, file_size, chunk_start + magic_index):
                return chunk_start + magic_index
            magic_index = chunk.find(_GZIP_MAGIC, magic_index + 1)
    return None


def _is_member_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether consecutive valid members from ``offset`` reach EOF or exceed the maximum stored block size.

    A single valid member can be a false positive: a payload may itself be an archive that deflate stores verbatim.
    Stored blocks have a bounded length, however, so the next block header interrupts any such nested sequence.
    """
    position = offset
    while position < file_size and position - offset <= _MAX_STORED_BLOCK:
        if not (record := _decode_member(file, position)):
            return False
        position = record.end
    return True


def _decode_member(file: BinaryIO, offset: int) -> Record | None:
    """Decode the gzip member at ``offset`` as a record. Return None if its checksum, headers or length are invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = bytearray()
    end = offset
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        end += len(compressed)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
            return None
    raw_headers, _, body = bytes(content).partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if (
        "warc-type" not in headers
        or not length.isdecimal()
        or body[int(length) :] != _BLANK_LINE
    ):
        return None
    return Record(
        offset, end - len(decompressor.unused_data), headers, body[: int(length)]
    )


def _columns(record: Record) -> tuple:
    headers = record.headers
    http_headers = None
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    header_values = map(
        headers.get,
        ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri"),
    )
    return (
        record.offset,
        record.end - record.offset,
        *header_values,
        headers,
        http_headers,
        payload,
    )


def _format_record(
    digest: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        PAGE_ID_HEADER.title(): page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", header_lines.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
