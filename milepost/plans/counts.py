"""Row count metrics for a job run."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RowCounts:
    rows_in: int
    rows_out: int

    @property
    def rows_removed(self) -> int:
        return self.rows_in - self.rows_out
