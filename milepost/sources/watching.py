"""Streaming file source that monitors a directory for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from milepost.session import prepare_session

# By default Spark silently skips files over a week older than the newest, such as copies that keep their mtime.
_MAX_FILE_AGE = "100000d"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that ingests each new file once, oldest first. With no limit, a batch reads all pending files."""
    prepare_session(spark)
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(
        maxFileAge=_MAX_FILE_AGE, **rate_limit
    )
