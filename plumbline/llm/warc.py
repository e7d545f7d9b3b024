"""Read and write WARC 1.1 archives in which each record is a separate gzip member.

Each task streams one archive at a time, on any file system that PyArrow supports.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.labels import quoted
from plumbline.llm.batches import BLOCK_BYTES, Blocks, map_arrow_blocks
from plumbline.operators.frames import select_columns
from plumbline.sources.files import Folder
from plumbline.sources.scratch import store

SUFFIX = ".warc.gz"
_HEADER = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:sha256:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Block-Digest: sha256:%s\r\n"
    "Content-Type: text/html; charset=utf-8\r\n"
    "Content-Length: %d\r\n"
    "\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14

SPAN_SCHEMA = "file string, offset bigint, length bigint, stored_sha256 binary, intact boolean, record_id string, url string"


class _Record(NamedTuple):
    end: int
    fields: dict[str, str]
    content: bytes


def write_archives(
    pages: DataFrame, output_dir: str, num_archives: int, captured_at: datetime
) -> DataFrame:
    """Write each page (`page_id`, `url`, `html`) as a record, and return each `file` with its number of `records`.

    `output_dir` must be new or empty. Pages are hash-partitioned into archives, so the output bytes are deterministic.
    A null `html` becomes an empty record, a null `url` becomes about:blank, and URL line breaks are percent-encoded.
    Rows are deduplicated on all three columns. Other columns are ignored, and empty input produces no archives.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.entries(""):
        raise FileExistsError(f"{output_dir} is not empty")
    target.make("")
    base_uri = target.uri("")

    def write_partition(blocks: Blocks) -> Blocks:
        rows = (
            row
            for block in blocks
            for row in zip(block["archive"].to_pylist(), block["record"].to_pylist())
        )
        distinct_rows = (row for row, _ in itertools.groupby(rows))
        for archive_id, members in itertools.groupby(distinct_rows, itemgetter(0)):
            file_name = f"pages-{archive_id:06d}{SUFFIX}"
            count = 0
            with creating(f"{base_uri}/{file_name}") as stream:
                for count, (_, member) in enumerate(members, 1):
                    stream.write(member)
            yield pa.record_batch({"file": [file_name], "records": [count]})

    url = r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    body = "coalesce(html, '')"
    date = quoted(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    header = f"format_string({quoted(_HEADER)}, id, {date}, {url}, sha2({body}, 256), octet_length({body}))"
    keyed_df = select_columns(
        pages,
        "url",
        "html",
        id="sha2(to_json(struct(page_id, url, sha2(html, 256) AS html)), 256)",
    )
    archive_id = f"int(pmod(xxhash64(id), {num_archives}))"
    records_df = select_columns(
        keyed_df, "id", archive=archive_id, record=f"binary(concat({header}, {body}))"
    )
    compressed_df = map_arrow_blocks(
        records_df, _compress_unique_records, records_df.schema.toDDL()
    )
    sorted_df = compressed_df.repartitionById(
        num_archives, "archive"
    ).sortWithinPartitions("archive", "id")
    return store(
        map_arrow_blocks(sorted_df, write_partition, "file string, records bigint")
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Return one row per byte span of each archive, with the `SPAN_SCHEMA` columns and optionally `content`.

    The spans cover every byte. A corrupt span (`intact` is false) extends from an unreadable offset to the next valid
    record, so corruption affects only the records it overlaps. A directory without archives yields no rows.
    """
    schema_ddl = SPAN_SCHEMA + (", content binary" if with_content else "")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(blocks: Blocks) -> Blocks:
        for uri in (uri for block in blocks for uri in block["path"].to_pylist()):
            with open_file(uri) as stream:
                spans = _scan_spans(stream, uri.rpartition("/")[2])
                for _, batch in itertools.groupby(
                    spans, lambda span: span["offset"] // BLOCK_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(list(batch), arrow_schema)

    return map_arrow_blocks(list_archives(spark, input_dir), read_partition, schema_ddl)


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the `path` and `length` of each archive, distributed across partitions by size. No content is read."""
    return (
        spark.read.format("binaryFile")
        .load(input_dir, pathGlobFilter=f"*{SUFFIX}")
        .select("path", "length")
    )


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BLOCK_BYTES)


@contextmanager
def creating(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so failed or retried tasks cannot corrupt the output."""
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=BLOCK_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _compress_unique_records(blocks: Blocks) -> Blocks:
    """Compress each record as a gzip member. Deduplicate within the partition so duplicates cannot skew an archive."""
    seen_ids = set()
    for block in blocks:
        new_rows = {
            record_id: i
            for i, record_id in enumerate(block["id"].to_pylist())
            if record_id not in seen_ids
        }
        seen_ids.update(new_rows)
        block = block.take(pa.array(new_rows.values(), pa.int64()))
        records = block["record"].to_pylist()
        members = [
            gzip.compress(record + _BLANK_LINE, compresslevel=3, mtime=0)
            for record in records
        ]
        yield block.drop_columns("record").append_column(
            "record", pa.array(members, pa.binary())
        )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. Hadoop URIs are unescaped and use s3a:// for S3."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _scan_spans(stream: BinaryIO, file_name: str) -> Iterator[dict]:
    offset, size = 0, stream.seek(0, io.SEEK_END)
    while offset < size:
        span = {"file": file_name, "offset": offset, "intact": False}
        if record := _read_record_at(stream, offset):
            metadata = {
                "record_id": record.fields.get("warc-record-id"),
                "url": record.fields.get("warc-target-uri"),
            }
            span |= {**metadata, "intact": True, "content": record.content}
        end = record.end if record else _find_next_record(stream, offset + 1, size)
        stream.seek(offset)
        checksum = hashlib.sha256()
        for start in range(offset, end, BLOCK_BYTES):
            checksum.update(stream.read(min(BLOCK_BYTES, end - start)))
        yield span | {"length": end - offset, "stored_sha256": checksum.digest()}
        offset = end


def _read_record_at(stream: BinaryIO, offset: int) -> _Record | None:
    """Return the record at `offset` if its gzip checksum and Content-Length are valid, otherwise None."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    try:
        while not decompressor.eof and (compressed := stream.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(compressed))
    except zlib.error:
        return None
    header, _, body = b"".join(chunks).partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content = body.removesuffix(_BLANK_LINE)
    if (
        not decompressor.eof
        or not version.startswith("WARC/")
        or fields.get("content-length") != str(len(content))
    ):
        return None
    return _Record(stream.tell() - len(decompressor.unused_data), fields, content)


def _find_next_record(stream: BinaryIO, offset: int, size: int) -> int:
    while offset < size:
        stream.seek(offset)
        magic_index = stream.read(_READ_BYTES + len(_GZIP_MAGIC)).find(_GZIP_MAGIC)
        if magic_index >= 0 and _read_record_at(stream, offset + magic_index):
            return offset + magic_index
        offset += magic_index + 1 if magic_index >= 0 else _READ_BYTES
    return size
