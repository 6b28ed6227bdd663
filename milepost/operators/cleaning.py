"""Row-level cleaning and validation. Optional columns missing from the source are skipped."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.quality import (
    CRITICAL_COLUMNS,
    PLAUSIBLE_TEMPERATURE_F,
    VALID_RANGES,
    all_of,
    normalize_code,
    is_in_range,
)
from milepost.schema import WEATHER_READINGS

# Address columns to trim. Code columns are also uppercased.
NAME_COLUMNS = ("street", "city", "county", "timezone")
CODE_COLUMNS = ("state", "country")


def get_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns that exist in `df`, in the given order."""
    available = set(df.columns)
    return [column for column in columns if column in available]


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"The source lacks required columns: {', '.join(missing)}")


def clean_strings(
    df: DataFrame,
    name_cols: Sequence[str] = NAME_COLUMNS,
    code_cols: Sequence[str] = CODE_COLUMNS,
) -> DataFrame:
    """Trim spaces (but not tabs) from name and code columns, and uppercase the code columns."""
    trimmed = {column: F.trim(column) for column in get_existing_columns(df, name_cols)}
    return df.withColumns(
        trimmed
        | {
            column: normalize_code(column)
            for column in get_existing_columns(df, code_cols)
        }
    )


def drop_null_critical(
    df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Drop rows with null or NaN in any of the columns. Unlike `dropna`, the null checks are pushed down to the scan."""
    require_columns(df, columns)
    float_cols = [
        column
        for column, dtype in df.dtypes
        if column in columns and dtype in ("float", "double")
    ]
    return df.where(
        all_of(
            [*map(F.isnotnull, columns), *(~F.isnan(column) for column in float_cols)]
        )
    )


def fill_null_weather(
    df: DataFrame, columns: Sequence[str] = WEATHER_READINGS, value: float = 0.0
) -> DataFrame:
    """Fill null and NaN weather readings with a constant. See `quality.imputation` for data-driven alternatives."""
    return df.fillna(value, get_existing_columns(df, columns))


def filter_valid_ranges(
    df: DataFrame, ranges: Mapping[str, tuple[float, float]] = VALID_RANGES
) -> DataFrame:
    """Keep rows whose values are within the inclusive bounds. Null and NaN count as out of range."""
    require_columns(df, list(ranges))
    return df.where(
        all_of(F.col(column).between(*bounds) for column, bounds in ranges.items())
    )


def flag_valid_range(
    df: DataFrame,
    column: str = "temperature_f",
    bounds: tuple[float, float] = PLAUSIBLE_TEMPERATURE_F,
    flag_col: str = "temp_valid",
) -> DataFrame:
    """Add a flag indicating whether the value is within `bounds`, without dropping any rows."""
    return (
        df.withColumn(flag_col, is_in_range(column, bounds))
        if column in df.columns
        else df
    )
