"""A monthly summary of the store, updated incrementally after loads and purges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.days import month_of_day
from holdlake.plans.reports import HOLD_GROUP_COLUMNS
from holdlake.schema import INTEGER, TEXT, struct_of
from holdlake.sources.versioned import CountTable

_SUMMARY_SCHEMA = struct_of(
    close_month=INTEGER,
    pickup_library=TEXT,
    inactive_reason=TEXT,
    item_type=TEXT,
    hold_count=INTEGER,
)


class MonthlySummary:
    """Hold counts by closing month, branch, reason and item type, stored at ``path``.

    Updates are idempotent: each change ID is committed atomically with its counts, so a scheduler
    can retry after a failure and the change is applied only once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = CountTable(
            spark, path, _SUMMARY_SCHEMA, ("close_month", *HOLD_GROUP_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, loaded_holds: DataFrame, change_id: str) -> bool:
        """Add newly loaded holds; late arrivals update past months. Return False if already applied."""
        return self._table.add(_count_by_month(loaded_holds, sign=1), change_id)

    def subtract(self, purged_holds: DataFrame, change_id: str) -> bool:
        """Subtract purged holds and drop empty groups. Return False if already applied."""
        return self._table.add(_count_by_month(purged_holds, sign=-1), change_id)


def _count_by_month(holds: DataFrame, sign: int) -> DataFrame:
    month = month_of_day("date_inactive").alias("close_month")
    return holds.groupBy(month, *HOLD_GROUP_COLUMNS).agg(
        (F.count("*") * sign).alias("hold_count")
    )
