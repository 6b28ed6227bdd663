"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from milepost.functions.quality import all_of, finite_or_null
from milepost.schema import FLAG, TIME

# Values are compared as one of these types to avoid casting numbers and timestamps to strings.
_PROFILE_TYPES = {"text": "string", "number": "double", "code": "bigint"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, NaN, blank and exact distinct counts and its numeric range.

    All columns share a single scan and a single shuffle of their distinct values.
    """
    stack_args = ", ".join(
        f"{position}, {_typed_values_sql(field)}"
        for position, field in enumerate(df.schema)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(_PROFILE_TYPES)})"
        )
        .groupBy("position", *_PROFILE_TYPES)
        .agg(F.count("*").alias("occurrences"))
    )
    column_positions = df.sparkSession.range(
        0, len(df.columns), numPartitions=1
    ).selectExpr("int(id) AS position")
    is_null = all_of(map(F.isnull, _PROFILE_TYPES))
    is_nan = F.isnan("number")
    numeric_value = F.when(~is_nan, F.col("number"))
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(F.get(F.lit(df.columns), "position").alias("column_name"))
        .agg(
            _count_where(F.lit(True)).alias("row_count"),
            _count_where(is_null).alias("null_count"),
            _count_where(is_nan).alias("nan_count"),
            _count_where(F.trim("text") == "").alias("blank_count"),
            F.count_if(~is_null & ~is_nan).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, type, row and null counts, and mean of finite values, in a single scan."""

    def describe_field(field: StructField) -> Column:
        column = f"`{field.name}`"
        mean = (
            F.avg(finite_or_null(column))
            if isinstance(field.dataType, NumericType)
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            mean.alias("mean_value"),
        )

    return df.agg(F.array(*map(describe_field, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def _count_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("occurrences"))), F.lit(0))


def _typed_values_sql(field: StructField) -> str:
    """Build one SQL expression per profile type: the column value for the matching type and NULL for the others."""
    column = f"`{field.name}`"
    if isinstance(field.dataType, NumericType):
        exprs = {"number": column}
    elif field.dataType in (TIME, FLAG):
        exprs = {"code": f"unix_micros({column})" if field.dataType == TIME else column}
    else:
        exprs = {"text": column}
    return ", ".join(
        f"CAST({exprs.get(profile_type, 'NULL')} AS {sql_type})"
        for profile_type, sql_type in _PROFILE_TYPES.items()
    )
