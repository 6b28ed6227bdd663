"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re

import pytest

from milepost.llm import queries
from milepost.llm.secret_scan import BASE_RULES, REPORT_RULES, Rule, SecretLedger
from tests.building import make_df
from tests.comparing import final_plan, sort_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, read_stored_rows

HISTORY_SCHEMA = "path string, version int, text string"
ACCESS = "AKIA" + "MADEUP01" * 2
HEX = "0123456789abcdef" * 2
PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def reference_findings(content: str | None, whole_match: bool = False) -> list[tuple]:
    findings = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, content or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(df) -> list[tuple]:
    return sort_rows(
        (*row[:-1], [tuple(finding) for finding in row.findings])
        for row in df.collect()
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"), BASE_RULES)


def test_findings_match_reference_regex_scan(spark, ledger):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "abc",
        "hunter22",
        "🚧",
        "é",
        " ",
        "\n",
    ]
    parts += [ACCESS[:-1], HEX[:12]]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        HEX,
        ACCESS,
        f"secret={HEX}",
        f"🚧{HEX} " * 20_000,
    ]
    rows = [*enumerate(texts), (None, HEX), (1, HEX), (1, HEX)]
    result_df = ledger.findings(documents(spark, rows)).select("doc_id", "findings")
    assert collect_findings(result_df) == sort_rows(
        (doc_id, reference_findings(content)) for doc_id, content in rows
    )


def test_incremental_update_scans_only_new_blob_and_rule_version_pairs(
    spark, ledger, tmp_path
):
    history = [
        ("a.cfg", 1, f"key {HEX}"),
        ("a.cfg", 2, "key removed"),
        ("copy.cfg", 1, f"key {HEX}"),
    ]
    assert [
        ledger.update(make_df(spark, history, HISTORY_SCHEMA)) for _ in range(2)
    ] == [2 * 3, 0]
    history += [("a.cfg", 3, f"key {HEX}"), ("new.cfg", 1, HEX[:20])]
    versions = make_df(spark, history, HISTORY_SCHEMA)
    assert ledger.update(versions) == 3

    strict_ledger = SecretLedger(
        spark, str(tmp_path / "ledger"), [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{20,}")]
    )
    assert strict_ledger.update(versions) == 3
    findings = [("hex", 4, 36)]
    common_rows = [
        ("a.cfg", 1, findings),
        ("a.cfg", 2, []),
        ("a.cfg", 3, findings),
        ("copy.cfg", 1, findings),
    ]
    assert collect_findings(strict_ledger.findings(versions)) == [
        *common_rows,
        ("new.cfg", 1, [("hex", 0, 20)]),
    ]
    assert collect_findings(ledger.findings(versions)) == [
        *common_rows,
        ("new.cfg", 1, []),
    ]


def test_ledger_deduplicates_entries_and_stores_no_secrets(spark, ledger, tmp_path):
    versions = make_df(spark, [("a", 1, HEX)], HISTORY_SCHEMA)
    ledger.update(versions)
    ledger.entries().write.mode("append").parquet(str(tmp_path / "ledger"))
    assert collect_findings(ledger.findings(versions)) == [("a", 1, [("hex", 0, 32)])]
    assert HEX not in str(ledger.entries().collect())


def test_redaction_merges_overlapping_secrets_and_preserves_clean_rows(spark, tmp_path):
    private_key = "-----BEGIN PRIVATE KEY-----\nTUFERSBVUA==\n-----END PRIVATE KEY-----"
    jwt = "eyJtYWRlIjoxfQ.eyJ1cCI6MTIzfQ." + "x" * 20
    texts = [
        f'🚧 token = "{HEX}" é {ACCESS}',
        f"{private_key} db://me:pw@host {jwt}.",
        "clean",
        None,
    ]
    docs = make_df(
        spark,
        [(content, -1, "mine") for content in texts],
        "text string, n_chars int, findings string",
    )
    redacted_df = SecretLedger(spark, str(tmp_path)).redact(docs, "#")
    assert redacted_df.dtypes == docs.dtypes and not re.search(
        "Python|Arrow|Pandas", final_plan(redacted_df)
    )
    expected = [
        ('🚧 token = "#" é #', 17),
        ("# db://me:#@host #.", 19),
        ("clean", -1),
        (None, -1),
    ]
    assert collect_rows(redacted_df) == sort_rows((*row, "mine") for row in expected)


def test_empty_input_returns_no_rows(spark, ledger):
    assert collect_findings(ledger.findings(make_df(spark, [], HISTORY_SCHEMA))) == []


def test_sample_matches_reference_regex_scan(spark, sample_dir):
    def summarise_findings(content: str | None) -> tuple:
        findings = reference_findings(content, whole_match=True)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        counts = (
            sum(finding[0] == kind for finding in findings) for kind, *_ in PATTERNS
        )
        return *counts, hashlib.sha256(spans.encode()).hexdigest()

    expected = [
        (doc_id, *summarise_findings(text))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert collect_rows(
        queries.secret_findings(spark, sample_dir).drop("spans")
    ) == sort_rows(expected)


def test_assignment_finding_includes_key_and_requires_min_value_length(spark, tmp_path):
    texts = [f'🚧 Token = "{HEX}"', "password = short"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:43,hex:11:43"
    assert collect_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_report_and_redaction_rules_keep_separate_spans_in_shared_ledger(
    spark, ledger, tmp_path
):
    versions = make_df(spark, [("a", 1, "token=hunter22")], HISTORY_SCHEMA)
    report_ledger = SecretLedger(spark, str(tmp_path / "ledger"), REPORT_RULES)
    assert collect_findings(report_ledger.findings(versions)) == [
        ("a", 1, [("assign", 0, 14)])
    ]
    assert collect_rows(ledger.redact(versions, "#")) == [("a", 1, "token=#")]
