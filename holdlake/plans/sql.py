"""What each job's query returns, in DuckDB SQL. The tests compare the two."""

from holdlake.functions.sql import IS_ACTIVITY_FILE, day_to_date_sql
from holdlake.operators.sql import (
    ARCHIVED_ROWS,
    COLUMNS,
    LOADABLE_LINES,
    build_loadable_sql,
    build_new_keys_sql,
)
from holdlake.schema import HOLD_COLUMNS, PAYLOAD_COLUMNS


def _build_pipe_delimited_sql(columns: tuple[str, ...]) -> str:
    return " || '|' || ".join(
        f"coalesce(CAST({name} AS VARCHAR), '')" for name in columns
    )


def _build_dashed_date_sql(column: str) -> str:
    text = f"CAST({column} AS VARCHAR)"
    dashed = f"substr({text}, 1, 4) || '-' || substr({text}, 5, 2) || '-' || substr({text}, 7)"
    return f"CASE WHEN length({text}) >= 6 THEN {dashed} ELSE {text} END"


HOLDS_REPORT = """
SELECT pickup_library, inactive_reason, item_type, count(item_type) AS hold_count,
       row_number() OVER (ORDER BY pickup_library, inactive_reason, item_type NULLS FIRST) AS row_no
FROM hold_history WHERE date_inactive BETWEEN 20180101 AND 20181231
GROUP BY pickup_library, inactive_reason, item_type"""

HOLDS_REPORT_SUBTOTALS = """
SELECT CAST(3 - grouping(pickup_library) - grouping(inactive_reason) - grouping(item_type)
            AS INTEGER) AS detail_level,
       pickup_library, inactive_reason, item_type, count(item_type) AS hold_count
FROM hold_history WHERE date_inactive BETWEEN 20180101 AND 20181231
GROUP BY ROLLUP (pickup_library, inactive_reason, item_type) HAVING count(*) > 0"""

CHECKOUTS_REPORT = """
SELECT branch_code, item_type, count(*) AS checkout_count,
       row_number() OVER (ORDER BY branch_code NULLS FIRST, item_type NULLS FIRST) AS row_no
FROM checkouts JOIN catalog_copies USING (item_id)
WHERE checkout_time BETWEEN 20180101000000 AND 20181231000000
GROUP BY branch_code, item_type"""

CHECKOUTS_REPORT_WHOLE_DAYS = """
SELECT branch_code, item_type, count(*) AS checkout_count,
       count(*) FILTER (checkout_time > 20181231000000) AS missed_count
FROM checkouts JOIN catalog_copies USING (item_id)
WHERE checkout_time BETWEEN 20180101000000 AND 20181231235959
GROUP BY branch_code, item_type"""

USABLE_REQUESTS = """
SELECT request_id, job_name, TRY_CAST(a AS BIGINT) AS first_day, TRY_CAST(b AS BIGINT) AS last_day
FROM (SELECT *, trim(string_split(job_argument, ',')[1], ' ') AS a,
             trim(string_split(job_argument, ',')[2], ' ') AS b
      FROM job_requests WHERE job_name IN ('holds', 'checkouts'))
WHERE regexp_full_match(a, '[0-9]{8}') AND regexp_full_match(b, '[0-9]{8}')"""

RUN_REPORT_REQUESTS = f"""
WITH asked AS ({USABLE_REQUESTS})
SELECT request_id, job_name, pickup_library AS branch_code, inactive_reason, item_type,
       count(item_type) AS row_count
FROM asked JOIN hold_history ON date_inactive BETWEEN first_day AND last_day
WHERE job_name = 'holds' GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT request_id, job_name, branch_code, NULL, item_type, count(*)
FROM checkouts JOIN catalog_copies USING (item_id)
JOIN asked ON checkout_time BETWEEN first_day * 1000000 AND last_day * 1000000
WHERE job_name = 'checkouts' GROUP BY 1, 2, 3, 5"""

PURGE_PREVIEW = f"""
WITH asked AS (
    SELECT request_id, CASE WHEN length(digits) = 8 THEN TRY_CAST(digits AS BIGINT) END AS milestone
    FROM (SELECT *, regexp_replace(job_argument, '[^0-9]', '', 'g') AS digits FROM job_requests)
    WHERE job_name = 'purge'
), counted AS (
    SELECT *, {day_to_date_sql("milestone")} IS NOT NULL AS is_date,
        (SELECT count(*) FROM hold_history WHERE date_inserted <= milestone) AS expired,
        (SELECT count(DISTINCT date_inserted) FROM hold_history
         WHERE date_inserted <= milestone) AS batches,
        (SELECT count(*) FROM hold_history WHERE date_inserted > milestone) AS kept
    FROM asked
)
SELECT request_id, milestone,
       CASE WHEN milestone IS NULL THEN 'bad_format' WHEN NOT is_date THEN 'not_a_date'
            WHEN expired = 0 THEN 'nothing_to_purge' ELSE 'purge' END AS verdict,
       CASE WHEN is_date THEN expired END AS expired_rows,
       CASE WHEN is_date THEN batches END AS expired_batches,
       CASE WHEN is_date THEN kept END AS kept_rows
FROM counted"""

DASHED_DATE_VIEW = f"""
SELECT date_inserted, line_id, {_build_dashed_date_sql("date_inactive")} AS closed_on,
       {_build_dashed_date_sql("date_hold_placed")} AS placed_on, {_build_dashed_date_sql("date_notified")} AS notified_on,
       {_build_dashed_date_sql("date_available")} AS available_on
FROM hold_history"""

HOLD_LOOKUPS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS lookup_name, count(*) AS row_count, min(date_inserted) AS first_batch,
               max(date_inserted) AS last_batch FROM hold_history WHERE {condition}"""
    for name, condition in {
        "branch": "pickup_library = 'LBCENT'",
        "reason": "inactive_reason = 'EXPIRED'",
        "item_type": "item_type = 'CONSOLE_GAME'",
        "hold_type": "hold_type = 'C'",
        "closed": "date_inactive BETWEEN 20180601 AND 20180607",
        "available": "date_available = 20180615",
        "branch_closed": """pickup_library = 'LBALDR'
            AND date_inactive BETWEEN 20180101 AND 20180331""",
        "key": "date_inserted = 20180604 AND line_id = 7",
    }.items()
)

CREATE_HOLD_STORE = "\nUNION ALL\n".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count,
               count(DISTINCT date_inserted) AS batch_count,
               '{",".join(HOLD_COLUMNS)}' AS column_list FROM hold_history WHERE {is_full}"""
    for stage, is_full in {
        "created": False,
        "filled": True,
        "kept": True,
        "replaced": False,
    }.items()
)

CLUSTER_HOLD_STORE = f"SELECT {COLUMNS} FROM hold_history"

EXPORT_HISTORY_DUMP = f"""
SELECT date_inserted, line_id, {_build_pipe_delimited_sql(HOLD_COLUMNS)} AS line_text FROM hold_history"""

PURGE_OLD_BATCHES = f"""
SELECT date_inserted, line_id,
       CASE WHEN date_inserted <= 20160101 THEN 'backup' ELSE 'store' END AS kept_in,
       {_build_pipe_delimited_sql(HOLD_COLUMNS)} AS line_text
FROM hold_history"""

RESTORE_FROM_ARCHIVE = f"SELECT {COLUMNS} FROM ({ARCHIVED_ROWS})"

UNPACK_ARCHIVED_FILES = f"""
SELECT file_name, modified_at, line_id, coalesce(line_text, '') AS line_text
FROM (SELECT file_name, modified_at, unnest(generate_series(1, max(line_id))) AS line_id
      FROM archive_lines WHERE {IS_ACTIVITY_FILE} GROUP BY file_name, modified_at)
LEFT JOIN archive_lines USING (file_name, modified_at, line_id)"""

REPAIR_STORE_FROM_ARCHIVE = f"""
SELECT {COLUMNS}, file_name FROM ({build_new_keys_sql(ARCHIVED_ROWS)}) WHERE date_inserted > 20140701"""

RECOVER_FULL_CODES = f"""
WITH raw AS (
    SELECT *, 'archive' AS code_source FROM ({build_loadable_sql("SELECT * FROM archive_lines")})
    UNION ALL BY NAME SELECT *, 'delivery' AS code_source FROM ({LOADABLE_LINES})
)
SELECT h.* REPLACE (
           coalesce(f[1], h.pickup_library) AS pickup_library,
           coalesce(f[2], h.inactive_reason) AS inactive_reason,
           coalesce(f[5], h.hold_type) AS hold_type,
           coalesce(f[6], h.override_flag) AS override_flag,
           coalesce(f[10], h.item_type) AS item_type),
       coalesce(code_source, 'none') AS code_source
FROM hold_history h LEFT JOIN raw USING ({COLUMNS})
QUALIFY row_number() OVER (PARTITION BY h.date_inserted, h.line_id
    ORDER BY raw.code_source, archived_at, file_name, modified_at, file_id) = 1"""

MERGE_MONTHLY_SUMMARY = """
SELECT date_inactive // 100 AS close_month, pickup_library, inactive_reason, item_type,
       count(*) AS hold_count
FROM hold_history WHERE date_inserted > 20160101 GROUP BY 1, 2, 3, 4"""

EXTRACT_DAILY_ACTIVITY = f"""
SELECT 'Holds_activity_for_20190501.lst' AS file_name, {_build_pipe_delimited_sql(PAYLOAD_COLUMNS)} || '|' AS line_text
FROM (SELECT * FROM live_holds
      WHERE date_inactive > 0 AND date_inactive < 20190501 AND inactive_reason = 'FILLED'
      UNION ALL
      SELECT * FROM live_holds WHERE date_inactive > 0 AND date_inactive < 20190131)
JOIN catalog_copies USING (item_id)"""

EXTRACT_LOAD_REPORT = f"""
SELECT pickup_library, inactive_reason, item_type, count(*) AS hold_count
FROM ({build_loadable_sql(EXTRACT_DAILY_ACTIVITY)})
WHERE date_inactive BETWEEN 20190101 AND 20190430 GROUP BY 1, 2, 3"""
