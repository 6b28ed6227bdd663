"""Term frequency analysis of accident descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.severity import SEVERITY_COUNT_COLUMNS, count_by_severity
from milepost.operators.dedup import top_n_per_group
from milepost.schema import SEVERITIES


def top_terms_by_severity(
    silver: DataFrame, top_n: int = 20, min_accidents: int = 5
) -> DataFrame:
    """Rank terms per severity by the share of their accidents with that severity. A term counts once per accident."""
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("description"), F.lit(r"\p{L}+"), 0)
    )
    term_counts = (
        silver.select("severity", F.explode(tokens).alias("term"))
        .groupBy("term")
        .agg(*count_by_severity())
    )
    stack_args = ", ".join(
        f"{severity}, {column}"
        for severity, column in zip(SEVERITIES, SEVERITY_COUNT_COLUMNS)
    )
    shares = (
        term_counts.selectExpr(
            f"stack({len(SEVERITIES)}, {stack_args}) AS (severity, accidents)",
            f"{' + '.join(SEVERITY_COUNT_COLUMNS)} AS all_accidents",
            "term",
        )
        .where(F.col("accidents") >= min_accidents)
        .withColumn("term_share", F.col("accidents") / F.col("all_accidents"))
    )
    order_by = [F.desc("term_share"), F.desc("accidents"), "term"]
    ranked = top_n_per_group(shares, ["severity"], order_by, top_n, "term_rank")
    return ranked.select(
        "severity", "term_rank", "term", "accidents", "all_accidents", "term_share"
    )
