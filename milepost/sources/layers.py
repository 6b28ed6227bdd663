"""Reader for layers written by other jobs."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.journal import has_pending_commit
from milepost.sources.naming import with_record_names
from milepost.sources.tables import Table


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read a full layer, partitioned by month or not, with canonical column names.

    A partially committed merge may leave duplicate rows, so such a layer is rejected to protect downstream jobs.
    """
    table = Table.open(spark, path)
    if has_pending_commit(table):
        raise RuntimeError(
            f"A merge into {path} has not finished; wait for it, or run it again if it was stopped"
        )
    if not table.exists():
        raise FileNotFoundError(f"There is no table at {path}; build it first")
    return with_record_names(table.read())
