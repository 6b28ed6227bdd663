"""Incremental secret scanning across all file versions, backed by a ledger of cached scan results.

A blob is a text identified by its content hash. The ledger is a Parquet table that records which rule versions have
run on each blob and what they found. Each run scans only the (blob, rule version) pairs missing from the ledger,
appends the results, and joins the findings back to every row with that content. An unchanged file is therefore
scanned once across its entire history and all its copies, and changing a rule reruns only that rule.

The ledger stores offsets, never the secrets themselves. Scanning uses only built-in Spark functions.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.llm.corpus import (
    MAX_BROADCAST_ENTRIES,
    content_id,
    join_results,
    broadcast_if_small,
    text_or_empty,
    replace_doc_text,
)
from milepost.llm.spans import merge_spans, replace_spans
from milepost.workspace import Snapshot

_SCAN_CACHE_SCHEMA = "content_id binary, scanned array<string>, findings array<struct<version: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose capture `group` is treated as a secret if it has at least `min_length` characters.

    Matches are leftmost, do not overlap and must not be empty. The group must end where the match ends; use a lookahead
    for trailing context. A finding covers only the secret, or the entire match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Return a version derived from a hash of the rule definition, so it never needs a manual bump."""
        prefix = "whole:" if self.whole_match else ""
        definition = f"{prefix}{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
# Password and token assignments, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus PEM private keys, signed JWTs, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL_PATTERN}[A-Za-z0-9+/=\s]+-----END {_KEY_LABEL_PATTERN}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)
# Redaction leaves an assignment's key name readable, whereas reports cover the whole assignment, including the name.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


class SecretLedger:
    """A cache of scan results stored at `path`, queried and updated with a given set of rules.

    Input rows are file versions with a `text` column (null is treated as empty) and any others, such as path and
    commit. Duplicates and nulls are allowed: each row gets the findings for its own text. Retried or concurrent runs
    may record a (blob, rule version) pair twice, which does not affect the results.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("Give at least one rule, and each a kind of its own")
        self._spark = spark
        self._path = path
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])

    def entries(self) -> DataFrame:
        """Return one row per run and blob, with `content_id`, the rule versions `scanned`, and their `findings`."""
        FileSystem(self._spark, self._path).make_folder(self._path)
        return self._spark.read.schema(_SCAN_CACHE_SCHEMA).parquet(self._path)

    def update(self, docs: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return how many were scanned."""
        scanned = (
            self.entries()
            .groupBy("content_id")
            .agg(F.flatten(F.collect_set("scanned")).alias("done"))
        )
        scan_state = (
            docs.select(content_id()).distinct().join(scanned, "content_id", "left")
        )
        missing_rules = scan_state.select(
            "content_id",
            F.array_except(self._versions, F.coalesce("done", F.array())).alias(
                "scanned"
            ),
        )
        with Snapshot(
            missing_rules.where("size(scanned) > 0"), pairs=F.sum(F.size("scanned"))
        ) as cache_misses:
            if cache_misses.is_empty:
                return 0
            blobs = docs.select(content_id(), text_or_empty())
            if cache_misses.measures["rows"] <= MAX_BROADCAST_ENTRIES:
                blobs = blobs.join(
                    F.broadcast(cache_misses.rows.select("content_id")),
                    "content_id",
                    "left_semi",
                )
            pending = blobs.dropDuplicates(["content_id"]).join(
                cache_misses.rows, "content_id"
            )
            self._scan(pending).write.mode("append").parquet(self._path)
            return cache_misses.measures["pairs"]

    def findings(self, docs: DataFrame) -> DataFrame:
        """Update the ledger and return the input rows with `findings` in place of `text`.

        Each finding has a `kind` and `start` and `end` offsets in code points. Findings are sorted by start, then by
        rule order. An existing `findings` column is overwritten.
        """
        with_findings = self._with_findings(docs).select(
            F.col("doc").withField("findings", F.col("findings")).alias("doc")
        )
        return with_findings.select("doc.*").drop("text")

    def redact(self, docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Update the ledger and return the input rows with each secret masked. Rows without findings are unchanged."""
        with_secrets = self._with_findings(docs).withColumn(
            "secrets", merge_spans(F.col("findings"))
        )
        masked = with_secrets.withColumn(
            "masked", replace_spans(F.col("doc.text"), F.col("secrets"), mask)
        )
        doc = F.when(
            F.size("secrets") > 0, replace_doc_text(docs, F.col("masked"))
        ).otherwise(F.col("doc"))
        return masked.select(doc.alias("doc")).select("doc.*")

    def _with_findings(self, docs: DataFrame) -> DataFrame:
        self.update(docs)
        cached = self.entries().select("content_id", F.inline("findings"))
        current = cached.withColumn(
            "rank", F.array_position(self._versions, F.col("version"))
        ).where("rank > 0")
        kinds = F.lit([rule.kind for rule in self._rules])
        sorted_findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rank", "end"))),
            lambda span: F.struct(
                kinds[span["rank"] - 1].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        findings_by_blob = broadcast_if_small(
            current.groupBy("content_id").agg(sorted_findings.alias("findings")),
            F.size("findings"),
        )
        return join_results(docs, findings_by_blob, "left").withColumn(
            "findings", F.coalesce("findings", F.array())
        )

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Scan blobs and return ledger rows. A match's end offset is the running sum of match and gap lengths."""
        match_lengths = F.flatten(
            F.array_compact(F.array(*map(_match_lengths, self._rules)))
        )
        matches = blobs.select(
            "content_id",
            "scanned",
            F.posexplode_outer(match_lengths).alias("number", "match"),
        )
        window = Window.partitionBy("content_id", "match.version").orderBy("number")
        end = F.sum("match.advance").over(window).cast("int")
        finding = F.expr(
            "IF(match.counts, struct(match.version, `end` - match.length AS start, `end`), NULL)"
        )
        with_offsets = matches.withColumn("end", end)
        return with_offsets.groupBy("content_id", "scanned").agg(
            F.collect_list(finding).alias("findings")
        )


def _match_lengths(rule: Rule) -> Column:
    """Return each match's end relative to the previous one, its finding length, and whether its secret is long enough.

    The result is null if the rule is not pending for this blob or does not match.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("group"),
    )
    lengths = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(rule.version).alias("version"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole" if rule.whole_match else "group"]).alias("length"),
            (F.length(part["group"]) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(
        F.array_contains("scanned", rule.version) & F.regexp_like("text", pattern),
        lengths,
    )
