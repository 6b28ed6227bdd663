"""Detect strings that remain distinct after cleaning but differ only in case or surrounding spaces and tabs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import has_text
from milepost.operators.joins import null_safe_join
from milepost.workspace import materialise

_PADDING = " \t"


def find_spelling_variants(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Map each spelling variant in `column` to its canonical spelling, with report counts for both.

    The canonical spelling is the most frequent one in each `within` group, with ties broken lexicographically. The
    result can be used as a lookup table to standardize the column.
    """
    keys = [*within, "folded"]
    counts = df.groupBy(*within, F.col(column).alias("spelling")).agg(
        F.count("*").alias("reports")
    )
    normalized = counts.withColumn(
        "folded", F.lower(F.btrim("spelling", F.lit(_PADDING)))
    )
    spellings = materialise(normalized.where(has_text("folded")))
    canonical = spellings.groupBy(*keys).agg(
        F.min_by("spelling", F.struct(-F.col("reports"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("reports").alias("usual_reports"),
        F.count("*").alias("spellings"),
    )
    variants = null_safe_join(spellings, canonical.where("spellings > 1"), keys).where(
        "spelling <> usual_spelling"
    )
    return variants.select(
        *within, "spelling", "reports", "usual_spelling", "usual_reports"
    )
