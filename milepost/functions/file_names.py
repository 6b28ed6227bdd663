"""Escape source file names so that Spark can read the files, and recover the original names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
_ESCAPED_NAME_PATTERN = r"\Aescaped-((?:[0-9A-F]{2})*+)\.(?:csv|txt)\z"
# Names that Spark's readers skip, that are invalid in a path, or that have a compression extension.
_UNSAFE_NAME_PATTERN = r"\A(?:[_.]|\z)|[/:\\\x00-\x1f]|\._COPYING_\z|(?i:\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd))\z"


def escape_file_name(name_col: str) -> Column:
    """Hex-encode a file name if it needs escaping. The result ends in .csv if and only if the original does."""
    suffix = F.when(F.col(name_col).endswith(CSV_SUFFIX), CSV_SUFFIX).otherwise(".txt")
    escaped = F.concat(F.lit("escaped-"), F.hex(name_col), suffix)
    return F.when(
        F.col(name_col).rlike(f"{_UNSAFE_NAME_PATTERN}|{_ESCAPED_NAME_PATTERN}"),
        escaped,
    ).otherwise(F.col(name_col))


def source_file() -> Column:
    """Return the original, unescaped base name of each row's source file."""
    file_name = F.col("_metadata.file_name")
    unescaped = F.unhex(F.regexp_extract(file_name, _ESCAPED_NAME_PATTERN, 1)).cast(
        "string"
    )
    # Spark reports the name as part of a URI, where a plus sign is literal and not an encoded space.
    decoded = F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))
    return F.when(file_name.rlike(_ESCAPED_NAME_PATTERN), unescaped).otherwise(decoded)
