"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.warc import build_page_index, read_archives, write_archives
from milepost.llm.warc_format import (
    GZIP_MAGIC,
    Gap,
    Record,
    format_record,
    parse_archive,
)
from milepost.sqltext import load_sql
from tests.building import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.texts import run_corpus_sql, text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"WARC/1.1\r\nnot a record\r\n\r\n",
    GZIP_MAGIC * 9,
    *(random.Random(n).randbytes(90) for n in range(5)),
]


def make_warc_record(record_id: int, block: bytes) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(fields, block)


def recover_blocks(data: bytes) -> list[bytes]:
    return [entry.block for entry in parse_archive(data) if isinstance(entry, Record)]


@settings(deadline=None, max_examples=500)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 300), st.binary(max_size=40))
def test_recovers_all_intact_records(
    is_compressed, relative_offset, num_removed, inserted
):
    members = [
        (gzip.compress if is_compressed else bytes)(make_warc_record(*item))
        for item in enumerate(BLOCKS)
    ]
    archive = b"".join(members)
    bounds = pairwise(accumulate(map(len, members), initial=0))
    offset = int(relative_offset * len(archive))
    corrupted = archive[:offset] + inserted + archive[offset + num_removed :]

    intact = {
        block
        for block, (start, end) in zip(BLOCKS, bounds)
        if end <= offset or start >= offset + num_removed
    }
    assert intact <= set(recover_blocks(corrupted)) <= set(BLOCKS)
    entries = list(parse_archive(corrupted))
    assert [entry.start for entry in entries] + [len(corrupted)] == [0] + [
        entry.end for entry in entries
    ]
    assert not any(
        isinstance(a, Gap) and isinstance(b, Gap) for a, b in pairwise(entries)
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"junk", "no version line"),
        (
            make_warc_record(0, b"payload").replace(b"payload", b"pAyload"),
            "block does not match its digest",
        ),
        (
            make_warc_record(0, b"payload").replace(b"Length: 7", b"Length: 99"),
            "block does not end where its length says",
        ),
        (
            make_warc_record(0, b"payload").replace(b"Length: 7", b"Length: -7"),
            "length is no number",
        ),
        (
            make_warc_record(0, b"payload")[:50],
            "header lacks or repeats a required field",
        ),
        (
            gzip.compress(make_warc_record(0, b"payload"))[:-8] + bytes(8),
            "gzip member is corrupt",
        ),
    ],
)
def test_gap_reports_byte_range_and_reason(damaged, problem):
    first = make_warc_record(1, b"before")
    _, gap, after = parse_archive(first + damaged + make_warc_record(2, b"after"))
    assert (gap, after.block) == (
        Gap(len(first), len(first) + len(damaged), problem),
        b"after",
    )


def test_parses_single_member_gzip_and_preserves_nested_archives():
    blocks = [
        b"first",
        make_warc_record(9, b"inner"),
        gzip.compress(make_warc_record(9, b"inner")),
    ]
    uncompressed = b"".join(make_warc_record(*item) for item in enumerate(blocks))
    assert (
        recover_blocks(uncompressed)
        == recover_blocks(gzip.compress(uncompressed))
        == blocks
    )


@pytest.mark.parametrize("level", [0, 9])
@pytest.mark.parametrize("harm", ["cut short", "wrong checksum", "altered record"])
def test_corrupt_single_member_gzip_yields_each_intact_record_once(harm, level):
    blocks = [f"block {i}: {text(random.Random(i), 100)}".encode() for i in range(200)]
    records = [make_warc_record(*item) for item in enumerate(blocks)]
    if harm == "altered record":
        records[7] = records[7].replace(blocks.pop(7)[:7], b"bLock 7")
    corrupted = gzip.compress(b"".join(records), level)
    if harm == "cut short":
        corrupted, blocks = corrupted[:-100], blocks[:-1]
    if harm == "wrong checksum":
        corrupted = corrupted[:-8] + bytes(8)

    assert recover_blocks(corrupted) == blocks
    concatenated = corrupted + gzip.compress(make_warc_record(200, b"after"))
    assert recover_blocks(concatenated) == [*blocks, b"after"]
    assert [
        entry[:2] for entry in parse_archive(concatenated) if isinstance(entry, Gap)
    ] == [(0, len(corrupted))]


def test_records_without_digest_are_not_recovered_from_corrupt_member():
    uncompressed = b"".join(
        make_warc_record(*item) for item in enumerate(BLOCKS)
    ).replace(b"WARC-Block-Digest", b"Remark")
    assert recover_blocks(gzip.compress(uncompressed)) == BLOCKS
    assert recover_blocks(gzip.compress(uncompressed)[:-8] + bytes(8)) == []


def test_pages_round_trip_through_archives(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = "\0🚧\r\n\r\n" * 2_000_000
    htmls = [large, large, large, small, small, None, "", huge]
    rows = [
        (n, url, html)
        for n, (url, html) in enumerate(zip([None, "http://a/é b\r\nX: y"] * 4, htmls))
    ]
    rows += [rows[0], rows[2], (None, "", large)]
    write_archives(
        with_clashing_columns(make_df(spark, rows, PAGE_SCHEMA)),
        str(tmp_path / "warc"),
        file_bytes=1,
    )

    def expected_index_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 2) if html == large and page_id != 2 else ("response", None)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    entries = read_archives(spark, str(tmp_path / "warc"))
    assert collect_rows(build_page_index(entries)) == sort_rows(
        expected_index_row(page_id, html) for page_id, _, html in rows
    )
    target_uris = set(collect_rows(entries.selectExpr("fields['warc-target-uri']")))
    assert target_uris == {("about:blank",), ("http://a/%C3%A9%20b%0D%0AX:%20y",)}
    decompressed = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    ]
    assert sum(data.count(b"WARC/1.1\r\n") for data in decompressed) == len(rows)


def test_file_size_is_bounded_regardless_of_page_size(spark, tmp_path):
    rng, file_bytes = random.Random(2), 100_000
    rows = [(n, "http://a", text(rng, 300 if n < 400 else 1)) for n in range(1000)]
    write_archives(
        make_df(spark, rows, PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "warc"),
        file_bytes=file_bytes,
    )

    entries = read_archives(spark, str(tmp_path / "warc"))
    records = collect_rows(
        entries.selectExpr("int(fields['page-id'])", "string(payload)", "`end` - start")
    )
    assert [(n, html) for n, html, _ in records] == [(n, html) for n, _, html in rows]
    _, *full_sizes = sorted(
        file.stat().st_size for file in tmp_path.glob("warc/*.warc.gz")
    )
    assert len(full_sizes) > 3 and file_bytes <= full_sizes[0] <= full_sizes[
        -1
    ] <= file_bytes + 32 * max(size for *_, size in records)


def test_corrupt_archive_loses_only_the_corrupt_record(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n, "http://a", text(rng, 300)) for n in range(10)]
    write_archives(
        make_df(spark, [*rows, (-1, "http://b", rows[4][2])], PAGE_SCHEMA).coalesce(1),
        str(tmp_path / "sound"),
    )
    target = (
        read_archives(spark, str(tmp_path / "sound"))
        .where("fields['page-id'] = '4'")
        .first()
    )
    data = bytearray(next(tmp_path.glob("sound/*.warc.gz")).read_bytes())
    data[target.start + 200] ^= 0xFF
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged/a.warc.gz").write_bytes(data)

    entries = read_archives(spark, str(tmp_path / "damaged"))
    gaps = collect_rows(entries.where("record_type = 'gap'"), "start", "end", "payload")
    assert gaps == [(target.start, target.end, data[target.start : target.end])]
    sizes = [(n, len(html.encode())) for n, _, html in rows if n != 4]
    assert collect_rows(build_page_index(entries), "page_id", "payload_bytes") == [
        (-1, None),
        *sizes,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "warc"))
    assert (
        collect_rows(build_page_index(read_archives(spark, str(tmp_path / "warc"))))
        == []
    )


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    expected = run_corpus_sql(load_sql("llm/page_records"), sample_dir)
    assert collect_rows(queries.archived_pages(spark, sample_dir)) == sort_rows(
        expected
    )
