"""DuckDB SQL reference implementation of the load rules, used to test the operators."""

from holdlake.functions.sql import BATCH_DATE, IS_ACTIVITY_FILE, parse_integer_sql
from holdlake.schema import HOLD_COLUMNS, PAYLOAD_COLUMNS

PAYLOAD = ", ".join(PAYLOAD_COLUMNS)
COLUMNS = ", ".join(HOLD_COLUMNS)

_TYPED_FIELDS = f"""
    f[1] AS pickup_library, f[2] AS inactive_reason, {parse_integer_sql("f[3]")} AS date_inactive,
    {parse_integer_sql("f[4]")} AS date_hold_placed, f[5] AS hold_type, f[6] AS override_flag,
    {parse_integer_sql("f[7]")} AS pickup_notices, {parse_integer_sql("f[8]")} AS date_notified,
    {parse_integer_sql("f[9]")} AS date_available, f[10] AS item_type"""


def build_parse_sql(query: str) -> str:
    """Build SQL that adds typed fields and ``reject_reason`` to the lines from ``query``."""
    return f"""
SELECT *, CASE
    WHEN date_inserted IS NULL THEN 'bad_batch_date'
    WHEN NOT (len(f) = 10 OR (len(f) = 11 AND f[11] = '')) THEN 'field_count'
    WHEN date_inactive IS NULL OR date_hold_placed IS NULL OR pickup_notices IS NULL
        OR date_notified IS NULL OR date_available IS NULL THEN 'bad_integer'
    END AS reject_reason
FROM (SELECT *, {_TYPED_FIELDS}, {BATCH_DATE} AS date_inserted
      FROM (SELECT *, string_split(line_text, '|') AS f FROM ({query}) WHERE {IS_ACTIVITY_FILE}))"""


def build_loadable_sql(query: str) -> str:
    """Build SQL that selects the valid lines from ``query`` and truncates their codes."""
    return f"""
SELECT * REPLACE (
    substr(pickup_library, 1, 6) AS pickup_library,
    substr(inactive_reason, 1, 20) AS inactive_reason, substr(hold_type, 1, 2) AS hold_type,
    substr(override_flag, 1, 2) AS override_flag, substr(item_type, 1, 20) AS item_type)
FROM ({build_parse_sql(query)}) WHERE reject_reason IS NULL"""


def build_deduplicate_sql(query: str, order_by: str) -> str:
    """Build SQL that keeps the first row for each key, ordered by ``order_by``."""
    return f"""
SELECT * FROM ({query})
QUALIFY row_number() OVER (PARTITION BY date_inserted, line_id ORDER BY {order_by}) = 1"""


def build_new_keys_sql(query: str) -> str:
    """Build SQL that selects the rows whose key is not in ``hold_history``."""
    return (
        f"SELECT * FROM ({query}) ANTI JOIN hold_history USING (date_inserted, line_id)"
    )


NUMBERED_LINES = """
SELECT file_id, file_name, modified_at, line_text,
       row_number() OVER (PARTITION BY file_id ORDER BY line_pos) AS line_id
FROM activity_lines JOIN activity_files USING (file_id)"""

PARSED_LINES = build_parse_sql(NUMBERED_LINES)
LOADABLE_LINES = build_loadable_sql(NUMBERED_LINES)
LOADED_ROWS = build_new_keys_sql(
    build_deduplicate_sql(LOADABLE_LINES, "file_name, modified_at, file_id")
)

ARCHIVED_ROWS = build_deduplicate_sql(
    build_loadable_sql("SELECT * FROM archive_lines"),
    "archived_at, file_name, modified_at",
)

READABLE_BACKUP_LINES = f"""
SELECT * FROM (
    SELECT *, {_TYPED_FIELDS}, {parse_integer_sql("f[11]")} AS date_inserted,
           {parse_integer_sql("f[12]")} AS line_id
    FROM (SELECT *, string_split(line_text, '|') AS f FROM backup_lines))
WHERE len(f) = 12 AND date_inserted IS NOT NULL AND line_id IS NOT NULL
  AND (f[3] = '' OR date_inactive IS NOT NULL) AND (f[4] = '' OR date_hold_placed IS NOT NULL)
  AND (f[7] = '' OR pickup_notices IS NOT NULL) AND (f[8] = '' OR date_notified IS NOT NULL)
  AND (f[9] = '' OR date_available IS NOT NULL)"""

RECOVERED_ROWS = build_new_keys_sql(
    build_deduplicate_sql(READABLE_BACKUP_LINES, "backup_name, line_text")
)
