"""What each traced step returns, in DuckDB SQL. The tests compare the two."""

from holdlake.functions.sql import BATCH_DATE, IS_ACTIVITY_FILE
from holdlake.operators.sql import (
    COLUMNS,
    LOADABLE_LINES,
    PARSED_LINES,
    build_deduplicate_sql,
    build_new_keys_sql,
)
from holdlake.plans.sql import HOLDS_REPORT


def _build_csv_cell_sql(column: str) -> str:
    return f"""coalesce(CASE WHEN regexp_matches({column}, '^$|^\\s|\\s$|[",]')
        THEN '"' || replace({column}, '"', '""') || '"' ELSE {column} END, '')"""


STORED_HOLDS = f"SELECT {COLUMNS} FROM hold_history"

WAITING_LINES = (
    f"SELECT file_id, file_name, modified_at, line_id, line_text FROM ({PARSED_LINES})"
)

WAITING_BATCHES = f"""
SELECT {BATCH_DATE} AS date_inserted, count(DISTINCT file_id) AS file_count,
       count(line_text) AS line_count
FROM activity_files LEFT JOIN activity_lines USING (file_id)
WHERE {IS_ACTIVITY_FILE} GROUP BY 1"""

LINE_FIELDS = f"""
SELECT file_id, line_id, CAST(unnest(range(1, len(f) + 1)) AS INTEGER) AS field_no,
       unnest(f) AS field_text
FROM ({PARSED_LINES})"""

LINE_FIELD_COUNTS = f"""
SELECT file_id, line_id, CAST(len(f) AS INTEGER) AS field_count,
       len(f) = 10 OR (len(f) = 11 AND f[11] = '') AS passes
FROM ({PARSED_LINES})"""

INCOMPLETE_ROWS = f"""
SELECT file_id, pickup_library, inactive_reason, date_inserted, line_id FROM ({PARSED_LINES})
WHERE pickup_library IS NULL OR inactive_reason IS NULL OR date_inserted IS NULL"""

CLIPPED_ROWS = f"""
SELECT file_id, line_id, pickup_library, inactive_reason, hold_type, override_flag, item_type
FROM ({LOADABLE_LINES})
WHERE pickup_library <> f[1] OR inactive_reason <> f[2] OR hold_type <> f[5]
   OR override_flag <> f[6] OR item_type <> f[10]"""

KEY_SUPPLIERS = f"""
SELECT date_inserted, line_id, file_id
FROM ({build_deduplicate_sql(LOADABLE_LINES, "file_name, modified_at, file_id")})"""

LINES_WITH_FREE_KEYS = f"SELECT date_inserted, line_id, file_id FROM ({build_new_keys_sql(LOADABLE_LINES)})"

REPORTED_HOLDS = f"{STORED_HOLDS} WHERE date_inactive BETWEEN 20180101 AND 20181231"

HOLDS_REPORT_LINES = f"""
SELECT 'Branch,Inactive reason,Item type,Count,2018-01-01,2018-12-31' AS line_text
UNION ALL
SELECT concat_ws(',', {_build_csv_cell_sql("pickup_library")}, {_build_csv_cell_sql("inactive_reason")},
                 {_build_csv_cell_sql("item_type")}, hold_count, '', '')
FROM ({HOLDS_REPORT})"""

REPORTED_CHECKOUTS = """
SELECT * FROM checkouts WHERE checkout_time BETWEEN 20180101000000 AND 20181231000000"""

REPORTED_COPIES = f"""
SELECT item_id, branch_code, count(*) AS checkout_count, item_type
FROM ({REPORTED_CHECKOUTS}) JOIN catalog_copies USING (item_id) GROUP BY 1, 2, 4"""

FILLED_LIVE_HOLDS = """
SELECT * FROM live_holds
WHERE date_inactive > 0 AND date_inactive < 20190501 AND inactive_reason = 'FILLED'"""

AGED_LIVE_HOLDS = (
    "SELECT * FROM live_holds WHERE date_inactive > 0 AND date_inactive < 20190131"
)

TYPED_LIVE_HOLDS = "SELECT * FROM live_holds JOIN catalog_copies USING (item_id)"

EXPIRING_HOLDS = f"{STORED_HOLDS} WHERE date_inserted <= 20160101"

PURGE_SIZE = f"""
SELECT count(*) AS expired_rows, count(DISTINCT date_inserted) AS expired_batches
FROM ({EXPIRING_HOLDS})"""
