"""Column expressions for hold status and derived metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdlake.functions.days import days_between

# The close reason that the source system sets when a borrower picks up a hold.
FILLED = "FILLED"


def is_filled() -> Column:
    """Return whether the close reason is exactly ``FILLED``; never null."""
    return F.col("inactive_reason").eqNullSafe(FILLED)


def is_closed() -> Column:
    """Return whether a live hold has a close date, valid or not."""
    return F.col("date_inactive") > 0


def is_open() -> Column:
    """Return whether a live hold has no close date, regardless of its reason; never null."""
    return F.col("date_inactive").isNull() | (F.col("date_inactive") <= 0)


def wait_days() -> Column:
    """Return days from hold placement to pickup availability, or null if either date is invalid."""
    return days_between("date_hold_placed", "date_available")


def shelf_days() -> Column:
    """Return days from pickup availability to closing, or null if either date is invalid."""
    return days_between("date_available", "date_inactive")


def hold_share() -> Column:
    """Return the ratio of ``filled_holds`` to ``checkout_count``, or null with no checkouts."""
    return F.try_divide("filled_holds", "checkout_count")
