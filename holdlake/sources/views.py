"""Expose the tables as SQL views for ad hoc queries."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from holdlake.errors import MissingTableError
from holdlake.lake import Lake
from holdlake.sources.tables import Tables

# Maps each view name to the ``Tables`` property that backs it.
_VIEWS = {
    "hold_history": "holds",
    "live_holds": "live_holds",
    "checkouts": "checkouts",
    "catalog_copies": "catalog",
    "copy_locations": "copy_locations",
    "item_types": "item_types",
}

# Table and column aliases for compatibility with the circulation staff's existing SQL.
_STAFF_VIEW_ALIASES = {
    "hold_history": (
        "inactive_holds",
        [
            "PickupLibrary",
            "InactiveReason",
            "DateInactive",
            "DateHoldPlaced",
            "HoldType",
            "Override",
            "NumberOfPickupNotices",
            "DateNotified",
            "DateAvailable",
            "ItemType",
            "DateInserted",
            "Id",
        ],
    ),
    "checkouts": ("ckos", ["Date", "Branch", "ItemId"]),
    "catalog_copies": ("item", ["Id", "Type"]),
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register temporary views for the tables present in ``data_dir`` and return their names.

    A view of a store is a snapshot of its current rows; register it again after a load.
    """
    tables, views = Tables(spark, data_dir), {}
    for name, table_attr in _VIEWS.items():
        with suppress(MissingTableError):
            views[name] = getattr(tables, table_attr)
    lake = Lake(spark, data_dir)
    if lake.store.exists():
        views |= {
            "quarantine": lake.quarantine.read(),
            "load_log": lake.load_log.read(),
        }
    for name, (alias, columns) in _STAFF_VIEW_ALIASES.items():
        if name in views:
            views[alias] = views[name].toDF(*columns)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register the views for ``data_dir`` and run a Spark SQL statement against them."""
    register_views(spark, data_dir)
    return spark.sql(statement)
