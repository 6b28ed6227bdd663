"""Serialise and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(
    re.escape(GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)")
# The fields that the standard requires of every record.
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record with lowercase field names. `start` and `end` are file offsets of the record or its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the headers if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range that could not be parsed, and the first validation error in it."""

    start: int
    end: int
    problem: str


class CorruptRecordError(ValueError):
    """Raised when validation fails. `rescued` holds any records recovered from the corrupt bytes."""

    def __init__(self, problem: str, rescued: Sequence[Record] = ()):
        super().__init__(problem)
        self.rescued = rescued


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_archive(data: bytes) -> Iterator[Record | Gap]:
    """Yield an archive's records and the gaps between them, which together cover every byte.

    After a validation error, parsing resumes at the next gzip member or version line, and the gap extends until one
    of those passes validation. Archives may be uncompressed, compressed or a mixture.

    A corrupt gzip member is reported as a gap in its entirety. If several records in it still match their digests, as
    in an archive compressed as a single member, they are yielded too. Digests cover content blocks but not headers.
    """
    offset, gap = 0, None
    while offset < len(data):
        parse = (
            _parse_gzip_member
            if data.startswith(GZIP_MAGIC, offset)
            else _parse_uncompressed_record
        )
        try:
            records, end = parse(data, offset)
        except CorruptRecordError as error:
            yield from error.rescued
            end = _find_next_record_start(data, offset, error.rescued)
            gap = gap._replace(end=end) if gap else Gap(offset, end, str(error))
        else:
            if gap:
                yield gap
            gap = None
            yield from records
        offset = end
    if gap:
        yield gap


def _find_next_record_start(
    data: bytes, offset: int, recovered: Sequence[Record]
) -> int:
    """Return the offset of the next gzip member or version line, or the end of the data if there is none.

    Gzip can store bytes uncompressed, so version lines within already recovered records are skipped to avoid duplicates.
    """
    recovered_end = recovered[-1].end if recovered else offset
    matches = _RECORD_START_PATTERN.finditer(data, offset + 1)
    return next(
        (
            match.start()
            for match in matches
            if match[0] == GZIP_MAGIC or match.start() >= recovered_end
        ),
        len(data),
    )


def _parse_gzip_member(data: bytes, start: int) -> tuple[list[Record], int]:
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    offset = start
    while not decompressor.eof:
        if offset >= len(data):
            raise CorruptRecordError(
                "gzip member is cut short",
                _recover_records(b"".join(chunks), start, offset),
            )
        try:
            chunks.append(
                decompressor.decompress(data[offset : offset + _INFLATE_CHUNK_BYTES])
            )
        except zlib.error as error:
            content, end = _inflate_until_error(data, start, offset)
            raise CorruptRecordError(
                "gzip member is corrupt", _recover_records(content, start, end)
            ) from error
        offset = min(len(data), offset + _INFLATE_CHUNK_BYTES)
    end = offset - len(decompressor.unused_data)
    content = b"".join(chunks)

    records, offset = [], 0
    while offset < len(content):
        try:
            (record,), offset = _parse_uncompressed_record(content, offset)
        except CorruptRecordError as parse_error:
            raise CorruptRecordError(
                str(parse_error), _recover_records(content, start, end)
            ) from parse_error
        records.append(record._replace(start=start, end=end))
    return records, end


def _inflate_until_error(data: bytes, start: int, offset: int) -> tuple[bytes, int]:
    """Decompress up to the first error. The failed chunk at `offset` gave no output, so retry it byte by byte."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = [decompressor.decompress(data[start:offset])]
    with suppress(zlib.error):
        while offset < len(data):
            chunks.append(decompressor.decompress(data[offset : offset + 1]))
            offset += 1
    return b"".join(chunks), offset


def _recover_records(content: bytes, start: int, end: int) -> list[Record]:
    """Recover the records with a verified digest from a corrupt gzip member.

    If only one is found it is discarded, as it may itself contain the corruption.
    """
    records, offset = [], 0
    while version := _VERSION_LINE_PATTERN.search(content, offset):
        offset = version.end()
        with suppress(CorruptRecordError):
            (record,), offset = _parse_uncompressed_record(content, version.start())
            if (
                record.fields.get("warc-block-digest", "").lower().partition(":")[0]
                in _DIGEST_ALGORITHMS
            ):
                records.append(record._replace(start=start, end=end))
    return records if len(records) > 1 else []


def _parse_uncompressed_record(data: bytes, start: int) -> tuple[list[Record], int]:
    version = _VERSION_LINE_PATTERN.match(data, start)
    if not version:
        raise CorruptRecordError("no version line")
    header_end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise CorruptRecordError("header has no end")
    fields = _parse_fields(data[version.end() : header_end].decode(errors="replace"))
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise CorruptRecordError("block does not end where its length says")
    block = data[block_start:block_end]
    if not _verify_digest(fields.get("warc-block-digest", ""), block):
        raise CorruptRecordError("block does not match its digest")
    end = block_end + len(_BLANK_LINE)
    return [Record(start, end, fields, block)], end


def _parse_fields(header: str) -> dict[str, str]:
    matches = [
        _FIELD_PATTERN.fullmatch(line)
        for line in re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    ]
    if not all(matches):
        raise CorruptRecordError("header has a line that is no field")
    names = [match[1].lower() for match in matches]
    # A truncated header that runs into the next record's header has duplicate required fields.
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS):
        raise CorruptRecordError("header lacks or repeats a required field")
    fields = {name: match[2].strip() for name, match in zip(names, matches)}
    if not re.fullmatch(r"[0-9]{1,15}", fields["content-length"]):
        raise CorruptRecordError("length is no number")
    return fields


def _verify_digest(expected_digest: str, block: bytes) -> bool:
    """Check a block against a base32 or hex digest. Passes if the digest is missing or its algorithm is unknown."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
