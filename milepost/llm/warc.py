"""Write web pages to WARC archives with revisit records, and read archives back while tolerating corruption.

I/O goes through Spark's built-in writer and reader, so archives can be stored on any file system Spark supports, and
failed or retried tasks leave no partial files behind.
"""

import gzip
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.llm.blocks import (
    BLOCK_BYTES,
    Columns,
    map_batches,
    iter_text_blocks,
    to_utf8_bytes,
)
from milepost.llm.corpus import broadcast_if_small, text_or_empty
from milepost.llm.warc_format import (
    Gap,
    Record,
    format_record,
    labelled_digest,
    parse_archive,
)
from milepost.operators.joins import null_safe_join
from milepost.workspace import materialise

GAP = "gap"
# Spark's writer limits files by line count, not bytes, so records are packed into lines of a known size.
_LINES_PER_FILE = 32
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_COLUMN_TYPES = {
    "path": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "fields": "map<string, string>",
    "payload": "binary",
    "problem": "string",
}


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `*.warc.gz` files in the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the response and
    the others become revisit records. Each record is a separate gzip member, with its page id in the Page-ID field.
    A file exceeds `file_bytes` by at most 32 records, which bounds the memory of the task that reads it.

    Null html becomes an empty payload and a null URL becomes about:blank. Invalid URL characters are percent-encoded.
    Duplicate rows produce duplicate records. A page with a null id is never a revisit target. Other columns are ignored.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests is vulnerable to collision attacks.
    df = df.withColumn("content_id", F.unhex(F.sha2("text", 256)))
    by_content = df.where(F.octet_length("text") >= min_revisit_bytes).groupBy(
        "content_id"
    )
    duplicates = by_content.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with_original = df.join(
        broadcast_if_small(duplicates.drop("copies")), "content_id", "left"
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    compress = partial(
        _iter_compressed_lines,
        date=date,
        line_bytes=max(1, file_bytes // _LINES_PER_FILE),
    )
    lines = map_batches(with_original, compress, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", _LINES_PER_FILE).text(
        path, compression="none", lineSep="\0"
    )
    fs = FileSystem(pages.sparkSession, path)
    fs.move(
        {
            f"{path}/{name}": f"{path}/{name.removesuffix('.txt')}.warc.gz"
            for name in fs.names_in(path)
        }
    )


def read_archives(
    spark: SparkSession, path: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Read the archives in a directory, returning one row per valid record or skipped byte range (gap).

    Every row has its file `path` and its `start` and `end` byte offsets. A record has its `record_type`, its header
    `fields` keyed by lowercase name, and its `payload`. A gap has the type "gap", the quarantined bytes as its payload,
    and the error in `problem`. A task loads one file at a time, which must be under 2 GB. Empty files produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(path)
        .select("path", "content")
    )
    return map_batches(
        files,
        _parse_archive_files,
        ", ".join(f"`{name}` {dtype}" for name, dtype in _ENTRY_COLUMN_TYPES.items()),
    )


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each response and revisit.

    Size and SHA-1 are computed from the payload as read. A revisit inherits both from its response, whose page id is
    in `refers_to`. All three are null if that response is missing.
    """
    records = entries.where("record_type IN ('response', 'revisit')").selectExpr(
        "try_cast(fields['page-id'] AS long) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "fields[IF(record_type = 'response', 'warc-record-id', 'warc-refers-to')] AS response_id",
    )
    records = materialise(records)
    responses = records.where("record_type = 'response'")
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    revisits = records.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = null_safe_join(revisits, targets, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _iter_compressed_lines(
    batches: Iterator[pa.RecordBatch], date: str, line_bytes: int
) -> Iterator[Columns]:
    buffer = bytearray()
    for block in iter_text_blocks(batches):
        for page, payload in zip(
            block.drop_columns("text").to_pylist(), to_utf8_bytes(block["text"])
        ):
            buffer += gzip.compress(
                _format_page_record(page, payload, date), compresslevel=6, mtime=0
            )
            if len(buffer) >= line_bytes:
                yield _to_output_line(bytes(buffer))
                buffer.clear()
    if buffer:
        yield _to_output_line(bytes(buffer))


def _to_output_line(members: bytes) -> Columns:
    """Strip the trailing zero byte from concatenated gzip members. The writer restores it as the line separator."""
    # That is the most significant byte of the last record's size. At 16 MB or more, an empty member supplies the zero.
    return {
        "line": [
            (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]
        ]
    }


def _format_page_record(page: dict, payload: bytes, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['content_id'].hex() + str(page_id)).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
    return format_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _parse_archive_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            data, rows, buffered_bytes = content.as_py(), [], 0
            for entry in parse_archive(data):
                rows.append(_entry_to_row(path, data, entry))
                buffered_bytes += max(len(rows[-1]["payload"]), entry.end - entry.start)
                if buffered_bytes >= BLOCK_BYTES:
                    yield {
                        name: [row.get(name) for row in rows]
                        for name in _ENTRY_COLUMN_TYPES
                    }
                    rows, buffered_bytes = [], 0
            yield {
                name: [row.get(name) for row in rows] for name in _ENTRY_COLUMN_TYPES
            }


def _entry_to_row(path: str, data: bytes, entry: Record | Gap) -> dict:
    location = {"path": path, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return location | {
            "record_type": GAP,
            "payload": data[entry.start : entry.end],
            "problem": entry.problem,
        }
    return location | {
        "record_type": entry.fields["warc-type"],
        "fields": entry.fields,
        "payload": entry.payload(),
    }
