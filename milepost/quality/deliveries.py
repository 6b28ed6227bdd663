"""Pre-load validation of landing files, represented as rows of `file_name`, `line_no` and `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.csv_cells import (
    header_names,
    is_blank,
    is_fast_path_record,
    parse_cell,
    split_cells,
    standard_header_names,
)
from milepost.functions.file_names import CSV_SUFFIX
from milepost.functions.quality import concat_matching_names
from milepost.operators.joins import null_safe_join
from milepost.schema import RECORD_COLUMNS, RECORD_SCHEMA, TEXT, build_schema


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the standard one, ignoring case. A shifted column would corrupt every row."""
    files = (
        lines.where(~is_blank("line_text"))
        .groupBy("file_name")
        .agg(
            F.min_by("line_text", "line_no").alias("header"),
            (F.count("*") - 1).alias("data_lines"),
        )
        .withColumns(
            {"names": header_names("header"), "standard": standard_header_names()}
        )
    )
    matches = F.zip_with(
        "names", "standard", lambda actual, expected: actual.eqNullSafe(expected)
    )
    first_mismatch = F.nullifzero(F.array_position(matches, False)).cast("int")
    return files.select(
        "file_name",
        F.size("names").alias("column_count"),
        first_mismatch.alias("first_mismatch"),
        F.isnull(first_mismatch).alias("header_ok"),
        F.size(F.array_except("standard", "names")).alias("missing_count"),
        F.size(
            F.filter("names", lambda name: ~F.array_contains("standard", name))
        ).alias("unknown_count"),
        "data_lines",
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return CSV data lines that a positional load would corrupt: wrong field count or unparseable values."""
    line_keys = ["file_name", "line_no"]
    non_blank = lines.where(
        F.col("file_name").endswith(CSV_SUFFIX) & ~is_blank("line_text")
    )
    candidates = non_blank.where(~is_fast_path_record("line_text")).withColumn(
        "cell_count", F.size(split_cells("line_text"))
    )
    cells = F.from_csv(
        "line_text", build_schema(**dict.fromkeys(RECORD_COLUMNS, TEXT)).toDDL()
    )
    # The generator blocks predicate pushdown of the filter below, which would parse the line once per column.
    parsed = candidates.select("*", F.inline(F.array(cells)))
    parse_failures = {
        field.name: F.isnotnull(field.name)
        & F.isnull(parse_cell(field.name, field.dataType))
        for field in RECORD_SCHEMA
        if field.dataType != TEXT
    }
    checked = parsed.select(
        *line_keys,
        "cell_count",
        concat_matching_names(parse_failures).alias("bad_columns"),
        "line_text"
    )
    malformed = checked.where(
        (F.col("cell_count") != len(RECORD_COLUMNS)) | (F.col("bad_columns") != "")
    )
    headers = non_blank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return null_safe_join(malformed, headers, line_keys, "left_anti")
