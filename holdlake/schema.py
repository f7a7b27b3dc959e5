"""Declared schemas, keys and column widths.

Dates are ``yyyymmdd`` integers and timestamps ``yyyymmddhhmmss`` integers, exactly as the source
system writes them, so 0 ("never") and invalid dates are preserved by every load, dump and restore.
"""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
UTC_TIME = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten fields of an activity line, in order.
PAYLOAD = struct_of(
    pickup_library=TEXT,
    inactive_reason=TEXT,
    date_inactive=INTEGER,
    date_hold_placed=INTEGER,
    hold_type=TEXT,
    override_flag=TEXT,
    pickup_notices=INTEGER,
    date_notified=INTEGER,
    date_available=INTEGER,
    item_type=TEXT,
)
PAYLOAD_COLUMNS = tuple(PAYLOAD.names)

# Distinct holds can have identical payloads, so rows are keyed by their source:
# the batch date from the file name and the line number within that file.
KEY_COLUMNS = ("date_inserted", "line_id")
HOLDS = StructType([*PAYLOAD, *struct_of(date_inserted=INTEGER, line_id=INTEGER)])
HOLD_COLUMNS = tuple(HOLDS.names)
REQUIRED_COLUMNS = ("pickup_library", "inactive_reason", *KEY_COLUMNS)

# Codes are truncated to these lengths on load.
CODE_WIDTHS = {
    "pickup_library": 6,
    "inactive_reason": 20,
    "hold_type": 2,
    "override_flag": 2,
    "item_type": 20,
}

# The modification time distinguishes files redelivered under the same name.
VERSION_COLUMNS = ("file_name", "modified_at")

ACTIVITY_FILES = struct_of(file_id=INTEGER, file_name=TEXT, modified_at=UTC_TIME)
ACTIVITY_LINES = struct_of(file_id=INTEGER, line_pos=INTEGER, line_text=TEXT)
ARCHIVE_LINES = struct_of(
    file_name=TEXT,
    modified_at=UTC_TIME,
    archived_at=UTC_TIME,
    line_id=INTEGER,
    line_text=TEXT,
)
DELIVERIES = struct_of(file_id=TEXT, file_name=TEXT, modified_at=UTC_TIME)
QUARANTINED_LINES = StructType(
    [*DELIVERIES, *struct_of(line_id=INTEGER, reject_reason=TEXT, line_text=TEXT)]
)
LOAD_LOG = struct_of(
    file_id=TEXT,
    file_name=TEXT,
    modified_at=UTC_TIME,
    line_count=INTEGER,
    inserted=INTEGER,
    ignored=INTEGER,
    rejected=INTEGER,
    load_status=TEXT,
    handled_at=UTC_TIME,
)
BACKUP_LINES = struct_of(backup_name=TEXT, line_text=TEXT)
REJECTED_BACKUP_LINES = struct_of(backup_name=TEXT, reject_reason=TEXT, line_text=TEXT)
LIVE_HOLDS = StructType([StructField("item_id", INTEGER), *PAYLOAD.fields[:-1]])
CHECKOUTS = struct_of(checkout_time=INTEGER, branch_code=TEXT, item_id=INTEGER)
CATALOG_COPIES = struct_of(item_id=INTEGER, item_type=TEXT)
COPY_LOCATIONS = struct_of(item_id=INTEGER, current_branch=TEXT)
ITEM_TYPES = struct_of(item_type=TEXT, audience=TEXT, language_group=TEXT)
JOB_REQUESTS = struct_of(request_id=INTEGER, job_name=TEXT, job_argument=TEXT)
