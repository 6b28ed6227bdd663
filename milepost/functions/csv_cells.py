"""Column expressions for splitting raw CSV lines into cells and parsing them as their column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from milepost.schema import (
    DOUBLE,
    FLAG,
    INT,
    RECORD_SCHEMA,
    STANDARD_HEADER,
    TEXT,
    TIME,
)

# A quoted or unquoted cell and its trailing comma. Possessive quantifiers avoid a stack overflow on long values.
_CELL_PATTERN = r'("(?:[^"\\]++|\\.)*+"|[^,]*+),'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_FRACTIONAL_SECONDS_PATTERN = r"(\.\d{1,9})?"
# Formats accepted by the CSV reader. Casts are more lenient, e.g. they accept "Y" for true.
_TYPE_PATTERNS = {INT: r"[+-]?\d+", FLAG: "(?i:true|false)", TIME: _TIMESTAMP_PATTERN}
# Common formats that are guaranteed to parse. Days after the 28th are excluded as they need calendar validation.
_FAST_PATH_PATTERNS = {
    TEXT: r'"[^"\\]*+"|[^,"]*+',
    INT: r"\d{1,9}",
    DOUBLE: r"-?\d++(?:\.\d++)?",
    FLAG: "False|True|false|true",
    TIME: r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8]) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def is_blank(line_col: str) -> Column:
    """Check whether a line contains only spaces, tabs and control characters. Spark's CSV reader skips such lines."""
    return ~F.col(line_col).rlike(r"[^\x00-\x20]")


def is_fast_path_record(line_col: str) -> Column:
    """Check a line against a fast regex that accepts most well-formed lines and never a malformed one."""
    cell_patterns = (
        f"(?>{_FAST_PATH_PATTERNS[field.dataType]}|)" for field in RECORD_SCHEMA
    )
    return F.col(line_col).rlike(rf"\A{','.join(cell_patterns)}\z")


def split_cells(line_col: str) -> Column:
    """Split a line into raw cells, preserving quotes."""
    return F.regexp_extract_all(F.concat(line_col, F.lit(",")), F.lit(_CELL_PATTERN), 1)


def unquote(cell: Column) -> Column:
    """Strip the enclosing quotes from a cell."""
    return F.regexp_replace(cell, r'(?s)\A"(.*)"\z', "$1")


def header_names(line_col: str) -> Column:
    """Parse a header line into lowercase column names."""
    return F.transform(split_cells(line_col), lambda cell: F.lower(unquote(cell)))


def standard_header_names() -> Column:
    """Return the standard header in the same format as `header_names`."""
    return F.split(F.lit(",".join(STANDARD_HEADER).lower()), ",")


def parse_cell(
    column: str, data_type: DataType, fractional_seconds: bool = False
) -> Column:
    """Parse a string column as `data_type`, returning null for malformed values."""
    if data_type == TEXT:
        return F.col(column)
    cast_expr = f"try_cast(`{column}` AS {data_type.simpleString()})"
    if data_type == DOUBLE:
        return F.expr(cast_expr)
    pattern = _TYPE_PATTERNS[data_type] + (
        _FRACTIONAL_SECONDS_PATTERN if data_type == TIME and fractional_seconds else ""
    )
    return F.expr(rf"CASE WHEN `{column}` RLIKE r'\A{pattern}\z' THEN {cast_expr} END")
