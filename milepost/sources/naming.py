"""Convert between CSV header names and canonical column names, such as `Humidity(%)` and `humidity_pct`."""

from pyspark.sql import DataFrame

from milepost.schema import HEADER_TO_COLUMN


def with_record_names(df: DataFrame) -> DataFrame:
    """Rename columns from CSV header names to canonical names. Other columns are unchanged."""
    return df.toDF(*(HEADER_TO_COLUMN.get(column, column) for column in df.columns))


def with_header_names(df: DataFrame) -> DataFrame:
    """Rename columns from canonical names to CSV header names, for consumers that expect them."""
    column_to_header = {column: name for name, column in HEADER_TO_COLUMN.items()}
    return df.toDF(*(column_to_header.get(column, column) for column in df.columns))


def has_header_names(df: DataFrame) -> bool:
    return not HEADER_TO_COLUMN.keys().isdisjoint(df.columns)


def with_storage_names(df: DataFrame, use_header_names: bool) -> DataFrame:
    """Convert canonical column names to CSV header names if the target table uses them."""
    return with_header_names(df) if use_header_names else df
