"""Write-audit-publish for rebuilt layers, so that an incomplete source cannot overwrite good data.

Each rebuild writes Silver and Gold to a new release directory. Publishing writes one small, numbered pointer file that
names this directory. Readers follow the latest pointer, so they always see two complete layers from the same run, even
if a job is interrupted. Previous releases are retained until they are deleted manually.
"""

import logging
import posixpath
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from milepost.files import FileSystem, ManagedFolder
from milepost.plans.census import take_census
from milepost.plans.gold import build_gold
from milepost.plans.silver import write_silver
from milepost.session import SMALL_SHUFFLE_TASKS, overriding
from milepost.sources.layers import read_layer

log = logging.getLogger(__name__)

MAX_MISSING_ID_RATIO = 0.01


@dataclass(frozen=True)
class Release:
    number: int
    silver: str
    gold: str


@dataclass(frozen=True)
class PublishResult:
    """The outcome of a rebuild. `refusal` is the rejection reason, or None if the rebuild was published."""

    bronze_rows: int
    silver_rows: int
    lost_ids: int
    refusal: str | None


def get_current_release(spark: SparkSession, releases_dir: str) -> Release | None:
    """Return the latest published release, or None if nothing has been published yet."""
    fs = FileSystem(spark, releases_dir)
    release_number = max(map(int, fs.names_in(f"{releases_dir}/published")), default=0)
    if not release_number:
        return None
    release_path = (
        f"{releases_dir}/{fs.read_note(f'{releases_dir}/published/{release_number}')}"
    )
    return Release(release_number, f"{release_path}/silver", f"{release_path}/gold")


def count_missing_ids(expected_ids: DataFrame, rebuilt_df: DataFrame) -> int:
    """Count the expected ids that are missing from `rebuilt_df`.

    Ids compress so well in a shuffle that coalescing partitions by size would leave one task sorting millions of them.
    """
    with overriding(expected_ids.sparkSession, SMALL_SHUFFLE_TASKS):
        return expected_ids.join(rebuilt_df, "id", "left_anti").count()


def rebuild_and_publish(
    bronze_df: DataFrame,
    releases_dir: str,
    max_loss: float = MAX_MISSING_ID_RATIO,
    header_names: bool = False,
) -> PublishResult:
    """Rebuild and publish Silver and Gold, unless Silver is empty or is missing over `max_loss` of the published ids."""
    spark = bronze_df.sparkSession
    current_release = get_current_release(spark, releases_dir)
    release_folder = ManagedFolder(spark, releases_dir, "release")
    silver_dir = f"{release_folder.path}/silver"
    gold_dir = f"{release_folder.path}/gold"
    with take_census(bronze_df) as distribution:
        counts = write_silver(
            bronze_df, silver_dir, header_names=header_names, census=distribution
        )

    missing_id_count = 0
    rejection_reason = None if counts.rows_out else "the new Silver has no rows"
    if current_release:
        published_ids = read_layer(spark, current_release.silver).select("id")
        missing_id_count = count_missing_ids(
            published_ids, read_layer(spark, silver_dir)
        )
        if missing_id_count > Fraction(str(max_loss)) * published_ids.count():
            rejection_reason = (
                rejection_reason
                or f"the new Silver lacks {missing_id_count} published ids, over {max_loss:.2%} of them"
            )

    if rejection_reason:
        log.warning("The rebuild was not published: %s", rejection_reason)
        release_folder.remove()
    else:
        build_gold(
            spark,
            silver_dir,
            gold_dir,
            header_names=header_names,
            silver_rows=counts.rows_out,
        )
        release_number = current_release.number + 1 if current_release else 1
        release_folder.publish_note(
            f"{releases_dir}/published/{release_number}",
            posixpath.basename(release_folder.path),
        )
        log.info("Published %s as release %d", release_folder.path, release_number)
    return PublishResult(
        counts.rows_in, counts.rows_out, missing_id_count, rejection_reason
    )
