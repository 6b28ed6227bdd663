"""Read raw CSV files as typed records.

The record readers skip blank lines and each file's header, and return one row per remaining line. Empty, missing or
malformed fields become null.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.csv_cells import (
    header_names,
    is_blank,
    parse_cell,
    standard_header_names,
)
from milepost.functions.file_names import CSV_SUFFIX, source_file
from milepost.operators.joins import null_safe_join, lookup_join
from milepost.schema import (
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    STANDARD_HEADER,
    TEXT,
    build_schema,
)
from milepost.session import prepare_session
from milepost.sources.watching import create_file_stream_reader
from milepost.workspace import Snapshot, materialise

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_CSV_OPTIONS = {
    "header": True,
    "mode": "PERMISSIVE",
    "enableDateTimeParsingFallback": False,
}
_CSV_GLOB_OPTIONS = {"pathGlobFilter": f"*{CSV_SUFFIX}"}


def read_by_position(
    spark: SparkSession,
    raw_dir: str,
    time_format: str = TIME_FORMAT,
    check_headers: bool = False,
) -> DataFrame:
    """Read the `*.csv` files in `raw_dir`, mapping fields to record columns by position.

    With `check_headers`, a non-standard header fails the read instead of producing misaligned columns.
    """
    prepare_session(spark)
    csv_schema = build_schema(
        **{
            header: field.dataType
            for header, field in zip(STANDARD_HEADER, RECORD_SCHEMA)
        }
    )
    reader = spark.read.schema(csv_schema).options(**_CSV_OPTIONS, **_CSV_GLOB_OPTIONS)
    return reader.csv(
        raw_dir, timestampFormat=time_format, enforceSchema=not check_headers
    ).toDF(*RECORD_COLUMNS)


def stream_by_position(
    spark: SparkSession,
    raw_dir: str,
    files_per_batch: int | None = 1,
    time_format: str = TIME_FORMAT,
) -> DataFrame:
    """Stream files from `raw_dir` regardless of extension. With no limit, a micro-batch reads all pending files."""
    reader = create_file_stream_reader(spark, RECORD_SCHEMA, files_per_batch)
    return reader.options(**_CSV_OPTIONS).csv(raw_dir, timestampFormat=time_format)


def read_by_header(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the `*.csv` files in `raw_dir`, mapping fields by each file's header and adding `source_file`.

    Missing columns are null, unknown columns are ignored, and timestamps may have fractional seconds. Header layouts
    are joined to the rows as data, so the query plan does not grow with the number of distinct layouts.
    """
    prepare_session(spark)
    layouts = Snapshot(
        _read_header_positions(spark, raw_dir), width=F.max(F.array_max("positions"))
    )
    string_schema = build_schema(
        **{f"cell_{index}": TEXT for index in range(layouts.measures["width"] or 1)}
    )
    lines = (
        spark.read.schema(string_schema)
        .options(**_CSV_OPTIONS, **_CSV_GLOB_OPTIONS)
        .csv(raw_dir)
        .select(F.array(*string_schema.names).alias("cells"), "_metadata.file_path")
    )
    aligned = lookup_join(lines, layouts.keep(), ["file_path"]).selectExpr(
        *(
            f"get(cells, positions[{index}] - 1) AS `{name}`"
            for index, name in enumerate(RECORD_COLUMNS)
        ),
        "source_file",
    )
    return aligned.withColumns(
        {
            field.name: parse_cell(field.name, field.dataType, fractional_seconds=True)
            for field in RECORD_SCHEMA
        }
    )


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all files in `raw_dir` as unparsed lines with columns `file_name`, `line_no` and `line_text`.

    Each split is read in order, so a line's number is its position in the split plus the line count of earlier splits.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialise(_with_read_order(spark.read.text(raw_dir)))
    split_stats = lines.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("read_order").alias("last_read")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - F.col("last_read")).alias("shift")
    )
    return null_safe_join(lines, offsets, split_keys).selectExpr(
        "file_name", "read_order + shift AS line_no", "line_text"
    )


def _read_header_positions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the 1-based position of each record column in each file's header, or 0 if the column is missing."""
    headers = (
        _with_read_order(spark.read.options(**_CSV_GLOB_OPTIONS).text(raw_dir))
        .where((F.col("file_block_start") == 0) & ~is_blank("line_text"))
        .groupBy("file_path", F.col("file_name").alias("source_file"))
        .agg(F.min_by("line_text", "read_order").alias("header"))
        .withColumn("names", header_names("header"))
    )
    positions = F.transform(
        standard_header_names(),
        lambda name: F.array_position("names", name).cast("int"),
    )
    return headers.select("file_path", "source_file", positions.alias("positions"))


def _with_read_order(df: DataFrame) -> DataFrame:
    return df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        source_file().alias("file_name"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
