"""Running aggregates over groups that are too large for one task.

A window function shuffles each group to a single task. This module instead range-partitions rows by (keys, order)
into evenly sized blocks. Each block is aggregated independently, and groups that span blocks are combined using one
partial aggregate row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join
from milepost.workspace import materialise

_BLOCK_COLUMN = "_block"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate with within-block and cross-block window frames, and a function to combine the two results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    row_frame: tuple[int, int]
    block_frame: tuple[int, int] = _PRECEDING_FRAME
    direction: Callable[[str], Column] = F.asc

    def over_rows(self, block_window: WindowSpec, order: str) -> Column:
        return self.aggregate(self.value).over(
            block_window.orderBy(self.direction(order)).rowsBetween(*self.row_frame)
        )

    def over_blocks(self, group_window: WindowSpec, partial_column: str) -> Column:
        return self.aggregate(partial_column).over(
            group_window.orderBy(self.direction(_BLOCK_COLUMN)).rowsBetween(
                *self.block_frame
            )
        )


def cumulative_sum(value: Column | str) -> RunningAggregate:
    """Sum the group's rows up to and including the current row. The value must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        lambda offset, local_sum: F.coalesce(offset, F.lit(0)) + local_sum,
        _CUMULATIVE_FRAME,
    )


def group_total(value: Column | str) -> RunningAggregate:
    """Sum all rows in the group."""
    return RunningAggregate(
        value, F.sum, F.coalesce, _UNBOUNDED_FRAME, block_frame=_UNBOUNDED_FRAME
    )


def max_preceding(value: Column | str) -> RunningAggregate:
    """Compute the maximum over the group's preceding rows."""
    return RunningAggregate(value, F.max, F.greatest, _PRECEDING_FRAME)


def min_following(value: Column | str) -> RunningAggregate:
    """Compute the minimum over the group's following rows."""
    return RunningAggregate(value, F.min, F.least, _PRECEDING_FRAME, direction=F.desc)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered by `order`, which must be unique within a group."""

    blocks: DataFrame
    # The first key in each block. Only these groups can span a block boundary.
    leading_keys: DataFrame
    keys: Sequence[str]
    order: str

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: str) -> "OrderedGroups":
        # Range boundaries are sampled, so materialise to give the partial aggregates and row windows the same blocks.
        blocks = materialise(
            df.repartitionByRange(*keys, order).withColumn(
                _BLOCK_COLUMN, F.spark_partition_id()
            )
        )
        leading_keys = (
            blocks.groupBy(_BLOCK_COLUMN)
            .agg(F.min(F.struct(_BLOCK_COLUMN, *keys)).alias("first"))
            .select("first.*")
        )
        return cls(blocks, leading_keys, keys, order)

    def with_columns(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate."""
        partition_columns = [*self.keys, _BLOCK_COLUMN]
        block_window = Window.partitionBy(*partition_columns)
        windowed_df = self.blocks.withColumns(
            {
                name: agg.over_rows(block_window, self.order)
                for name, agg in aggregates.items()
            }
        )
        joined_df = null_safe_join(
            windowed_df,
            F.broadcast(self._carried(aggregates)),
            partition_columns,
            "left",
        )
        combined_columns = {
            name: agg.combine(F.col(f"_carried.{name}"), F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(
            self, blocks=joined_df.withColumns(combined_columns).drop("_carried")
        )

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, blocks=self.blocks.where(condition))

    def rows(self) -> DataFrame:
        return self.blocks.drop(_BLOCK_COLUMN)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return cross-block aggregates for each block's first and last group (at most two rows per shuffle partition)."""
        boundary_groups = self.blocks
        if self.keys:
            boundary_groups = null_safe_join(
                boundary_groups, F.broadcast(self.leading_keys), self.keys, "left_semi"
            )
        partial_aggregates = boundary_groups.groupBy(*self.keys, _BLOCK_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        group_window = Window.partitionBy(*self.keys)
        cross_block_values = F.struct(
            *(
                agg.over_blocks(group_window, name).alias(name)
                for name, agg in aggregates.items()
            )
        )
        return partial_aggregates.select(
            *self.keys, _BLOCK_COLUMN, cross_block_values.alias("_carried")
        )


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregate columns. The input must have one row per combination of `keys` and `order`."""
    return OrderedGroups.of(df, keys, order).with_columns(**aggregates).rows()
