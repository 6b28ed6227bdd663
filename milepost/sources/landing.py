"""Reconstruct raw files from a table of numbered lines, with one output file per source file regardless of size.

Lines are range-partitioned, sorted and written in parallel, then the file system concatenates each file's parts.
Where concatenation is unsupported, as on S3, a single task writes each file. The output is the same either way.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from milepost.files import ManagedFolder
from milepost.functions.file_names import escape_file_name


def write_landing_files(lines: DataFrame, raw_dir: str) -> str:
    """Write `file_name`, `line_no` and `line_text` rows as files in `raw_dir`, and return that directory.

    Readers never see partially written files. File names that Spark would skip or misread are escaped on disk.
    """
    staging = ManagedFolder(lines.sparkSession, raw_dir, "_staging")
    named_lines = lines.select(
        escape_file_name("file_name").alias("name"), "line_no", "line_text"
    )
    can_concat = staging.can_concatenate(raw_dir)
    partitioned = (
        named_lines.repartitionByRange("name", "line_no")
        if can_concat
        else named_lines.repartition("name")
    )
    try:
        writer = (
            partitioned.sortWithinPartitions("name", "line_no")
            .drop("line_no")
            .write.partitionBy("name")
        )
        writer.option("maxRecordsPerFile", 0).text(staging.path, compression="none")

        parts_by_file, moves = {}, {}
        for entry in staging.names_in(staging.path):
            partition_dir = f"{staging.path}/{entry}"
            parts = sorted(
                staging.names_in(partition_dir),
                key=lambda part: int(part.split("-")[1]),
            )
            staged_file = f"{partition_dir}/{parts[0] if len(parts) == 1 else 'whole'}"
            if len(parts) > 1:
                parts_by_file[staged_file] = [
                    f"{partition_dir}/{part}" for part in parts
                ]
            moves[staged_file] = f"{raw_dir}/{unquote(entry.removeprefix('name='))}"
        staging.concatenate(parts_by_file)
        staging.move(moves)
    finally:
        staging.remove()
    return raw_dir
