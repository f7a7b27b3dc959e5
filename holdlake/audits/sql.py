"""What each audit returns, in DuckDB SQL. The tests compare the two."""

from holdlake.functions.sql import (
    BATCH_DATE,
    CHECKOUT_DATE,
    IS_ACTIVITY_FILE,
    date_to_day_sql,
    day_to_date_sql,
)
from holdlake.operators.sql import (
    ARCHIVED_ROWS,
    COLUMNS,
    LOADABLE_LINES,
    LOADED_ROWS,
    NUMBERED_LINES,
    PARSED_LINES,
    PAYLOAD,
    READABLE_BACKUP_LINES,
)
from holdlake.schema import CODE_WIDTHS, PAYLOAD_COLUMNS

QUARANTINE_REJECTED_LINES = f"""
SELECT file_id, file_name, line_id, reject_reason, line_text
FROM ({PARSED_LINES}) WHERE reject_reason IS NOT NULL"""

_RAW_CODES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name} AS raw_value,
               substr({name}, 1, {width}) AS clipped_value FROM lines"""
    for name, width in CODE_WIDTHS.items()
)

CLIPPED_CODE_COLLISIONS = f"""
WITH lines AS (SELECT * FROM ({PARSED_LINES}) WHERE reject_reason IS NULL)
SELECT column_name, raw_value, clipped_value, count(*) AS line_count,
       count(*) OVER (PARTITION BY column_name, clipped_value) AS merged_values
FROM ({_RAW_CODES}) GROUP BY 1, 2, 3 QUALIFY merged_values > 1"""

_DIFFERING = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in PAYLOAD_COLUMNS
)

KEY_CONFLICTS = f"""
WITH winners AS (
    SELECT {COLUMNS}, CAST(NULL AS BIGINT) AS file_id FROM hold_history
    UNION ALL SELECT {COLUMNS}, file_id FROM ({LOADED_ROWS})
)
SELECT a.file_id, line_id, date_inserted, b.file_id AS winner_file_id,
       concat_ws(',', {_DIFFERING}) AS differing_columns
FROM ({LOADABLE_LINES}) a JOIN winners b USING (date_inserted, line_id)
WHERE differing_columns <> ''"""

REPORT_RESTATEMENT = f"""
SELECT pickup_library, inactive_reason, item_type,
       count(item_type) FILTER (NOT added) AS count_before, count(item_type) AS count_after,
       count(item_type) FILTER (added) AS added_holds,
       max(date_inserted) FILTER (added) AS latest_batch
FROM (SELECT {COLUMNS}, false AS added FROM hold_history
      UNION ALL SELECT {COLUMNS}, true FROM ({LOADED_ROWS}))
WHERE date_inactive BETWEEN 20180101 AND 20181231
GROUP BY 1, 2, 3 HAVING added_holds > 0"""

MISSING_BATCH_DAYS = f"""
WITH covered AS (
    SELECT date_inserted AS d FROM hold_history
    UNION SELECT {BATCH_DATE} FROM activity_files WHERE {IS_ACTIVITY_FILE}
), calendar AS (
    SELECT n, {date_to_day_sql("(DATE '2019-01-01' + CAST(n AS INTEGER))")} AS d FROM range(120) AS t(n)
)
SELECT min(d) AS first_missing, max(d) AS last_missing, count(*) AS missing_days
FROM (SELECT d, n - row_number() OVER (ORDER BY n) AS run FROM calendar ANTI JOIN covered USING (d))
GROUP BY run"""

TRUNCATED_BATCHES = f"""
WITH lengths AS (
    SELECT {BATCH_DATE} AS date_inserted, max(line_id) AS file_lines
    FROM (SELECT file_name, line_id FROM archive_lines
          UNION ALL SELECT file_name, line_id FROM ({NUMBERED_LINES}))
    WHERE {IS_ACTIVITY_FILE} GROUP BY 1
)
SELECT date_inserted, count(*) AS stored_rows, max(line_id) AS last_stored_line, file_lines
FROM hold_history JOIN lengths USING (date_inserted)
GROUP BY date_inserted, file_lines HAVING file_lines > max(line_id)"""

EXTRACT_LOSSES = """
WITH due AS (
    SELECT * FROM live_holds
    WHERE date_inactive > 0 AND date_inactive < 20190501 AND inactive_reason = 'FILLED'
    UNION ALL SELECT * FROM live_holds WHERE date_inactive > 0 AND date_inactive < 20190131
), fates AS (
    SELECT pickup_library, CASE WHEN c.item_id IS NULL THEN 'dropped'
        WHEN date_hold_placed IS NULL OR pickup_notices IS NULL OR date_notified IS NULL
            OR date_available IS NULL THEN 'rejected' ELSE 'loadable' END AS fate
    FROM due LEFT JOIN catalog_copies c ON due.item_id = c.item_id
)
SELECT pickup_library, count(*) AS due_lines, count(*) FILTER (fate = 'dropped') AS dropped_lines,
       count(*) FILTER (fate = 'rejected') AS rejected_lines,
       count(*) FILTER (fate = 'loadable') AS loadable_lines
FROM fates GROUP BY pickup_library"""

_STORED_CODES = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS spelling, date_inserted FROM hold_history"
    for name in CODE_WIDTHS
)

CODE_SPELLING_VARIANTS = f"""
SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, upper(nfc_normalize(trim(spelling, ' ')))
                             ORDER BY count(*) DESC, spelling) AS usual_spelling,
       count(*) AS row_count, max(date_inserted) AS latest_batch
FROM ({_STORED_CODES}) WHERE spelling IS NOT NULL
GROUP BY column_name, spelling QUALIFY spelling <> usual_spelling"""

_FAILURES = {
    "missing_text": "pickup_library = '' OR inactive_reason = '' OR coalesce(item_type, '') = ''",
    "padded_text": """pickup_library <> trim(pickup_library, ' ')
        OR inactive_reason <> trim(inactive_reason, ' ') OR item_type <> trim(item_type, ' ')""",
    "bad_close_date": f"{day_to_date_sql('date_inactive')} IS NULL",
    "bad_placed_date": f"{day_to_date_sql('date_hold_placed')} IS NULL",
    "bad_optional_date": f"""
        (date_notified IS DISTINCT FROM 0 AND {day_to_date_sql("date_notified")} IS NULL)
        OR (date_available IS DISTINCT FROM 0 AND {day_to_date_sql("date_available")} IS NULL)""",
    "closed_before_placed": f"{day_to_date_sql('date_inactive')} < {day_to_date_sql('date_hold_placed')}",
    "bad_code": """coalesce(hold_type, '') NOT IN ('T', 'C')
        OR coalesce(override_flag, '') NOT IN ('Y', 'N')""",
    "bad_notices": "pickup_notices IS NULL OR pickup_notices < 0",
}

HISTORY_QUALITY_CHECKS = "\nUNION ALL\n".join(
    f"""SELECT date_inserted, '{name}' AS check_name, count(*) FILTER ({failure}) AS failed_rows,
               count(*) AS batch_rows
        FROM hold_history GROUP BY date_inserted HAVING failed_rows > 0"""
    for name, failure in _FAILURES.items()
)

LINE_ID_GAPS = """
SELECT date_inserted, earlier + 1 AS gap_start, line_id - 1 AS gap_end,
       line_id - 1 - earlier AS missing_lines
FROM (SELECT date_inserted, line_id,
             lag(line_id, 1, 0) OVER (PARTITION BY date_inserted ORDER BY line_id) AS earlier
      FROM hold_history WHERE line_id >= 1)
WHERE line_id - earlier > 1"""

ARRIVAL_LAG_PROFILE = f"""
SELECT inactive_reason, lag_days, count(*) AS hold_count,
       sum(count(*)) OVER (PARTITION BY inactive_reason ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY inactive_reason) AS arrived_share
FROM (SELECT inactive_reason,
             {day_to_date_sql("date_inserted")} - {day_to_date_sql("date_inactive")} AS lag_days
      FROM hold_history)
WHERE lag_days IS NOT NULL GROUP BY 1, 2"""

PURGE_IMPACT_BY_YEAR = f"""
SELECT CAST(year({day_to_date_sql("date_inactive")}) AS INTEGER) AS close_year, inactive_reason,
       count(*) FILTER (date_inserted <= 20160101) AS lost_rows,
       count(*) FILTER (date_inserted > 20160101) AS kept_rows,
       count(*) FILTER (date_inserted <= 20160101) / count(*) AS lost_share
FROM hold_history GROUP BY 1, 2"""

ARCHIVE_RECONCILIATION = f"""
WITH compared AS (
    SELECT date_inserted, CASE
        WHEN b.line_id IS NULL THEN 'store' WHEN a.line_id IS NULL THEN 'archive'
        WHEN concat_ws(',', {_DIFFERING}) = '' THEN 'equal' ELSE 'differing' END AS outcome
    FROM hold_history a FULL JOIN ({ARCHIVED_ROWS}) b USING (date_inserted, line_id)
)
SELECT date_inserted, count(*) FILTER (outcome = 'equal') AS equal_rows,
       count(*) FILTER (outcome = 'differing') AS differing_rows,
       count(*) FILTER (outcome = 'store') AS store_only,
       count(*) FILTER (outcome = 'archive') AS archive_only,
       bool_and(outcome IN ('equal', 'archive')) AS restorable
FROM compared GROUP BY date_inserted"""

BACKUP_INTEGRITY = f"""
WITH ranked AS (
    SELECT backup_name, h.line_id IS NOT NULL AS is_stored,
           row_number() OVER (PARTITION BY date_inserted, line_id
                              ORDER BY backup_name, line_text) = 1 AS wins, copies
    FROM (SELECT backup_name, line_text, date_inserted, line_id, count(*) AS copies
          FROM ({READABLE_BACKUP_LINES}) GROUP BY 1, 2, 3, 4)
    LEFT JOIN hold_history h USING (date_inserted, line_id)
)
SELECT backup_name, line_count,
       CAST(line_count - coalesce(sum(copies), 0) AS BIGINT) AS unreadable_lines,
       CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS repeated_lines,
       count(*) FILTER (NOT wins) AS outranked_lines,
       count(*) FILTER (wins AND is_stored) AS stored_lines,
       count(*) FILTER (wins AND NOT is_stored) AS restorable_lines
FROM (SELECT backup_name, count(*) AS line_count FROM backup_lines GROUP BY 1)
LEFT JOIN ranked USING (backup_name) GROUP BY backup_name, line_count"""

IDENTICAL_BATCHES = f"""
WITH batches AS (
    SELECT date_inserted, count(*) AS row_count, list_sort(list(struct_pack({PAYLOAD}))) AS content
    FROM hold_history GROUP BY date_inserted
)
SELECT date_inserted, min(date_inserted) OVER (PARTITION BY content) AS original_date, row_count
FROM batches QUALIFY original_date < date_inserted"""

HOLDS_REPORT_WITHOUT_RESENDS = f"""
SELECT pickup_library, inactive_reason, item_type, count(item_type) AS reported_count,
       count(item_type) FILTER (original_date IS NOT NULL) AS resent_count,
       count(item_type) FILTER (original_date IS NULL) AS corrected_count
FROM hold_history LEFT JOIN ({IDENTICAL_BATCHES}) USING (date_inserted)
WHERE date_inactive BETWEEN 20180101 AND 20181231 GROUP BY 1, 2, 3"""

BATCH_SIMILARITIES = f"""
WITH members AS (
    SELECT DISTINCT date_inserted, struct_pack({PAYLOAD}) AS payload FROM hold_history
), sized AS (SELECT *, count(*) OVER (PARTITION BY date_inserted) AS size FROM members)
SELECT a.date_inserted AS earlier_batch, b.date_inserted AS later_batch,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b
  ON a.payload IS NOT DISTINCT FROM b.payload AND a.date_inserted < b.date_inserted
GROUP BY 1, 2, a.size, b.size"""

REPEATED_PAYLOAD_INFLATION = f"""
SELECT pickup_library, inactive_reason, count(*) AS row_count,
       count(DISTINCT payload) AS distinct_payloads,
       count(*) - count(DISTINCT (payload, date_inserted)) AS repeats_within_batches,
       count(DISTINCT (payload, date_inserted)) - count(DISTINCT payload) AS repeats_across_batches
FROM (SELECT *, struct_pack({PAYLOAD}) AS payload FROM hold_history)
WHERE date_inactive BETWEEN 20180101 AND 20181231 GROUP BY 1, 2"""

UNMATCHED_CHECKOUTS = """
SELECT branch_code, count(*) AS checkout_count,
       count(*) FILTER (k.item_id IS NULL) AS null_item_rows,
       count(k.item_id) FILTER (c.item_id IS NULL) AS unknown_item_rows,
       count(DISTINCT k.item_id) FILTER (c.item_id IS NULL) AS unknown_items,
       count(*) FILTER (c.item_id IS NULL) / count(*) AS lost_share
FROM checkouts k LEFT JOIN catalog_copies c ON k.item_id = c.item_id GROUP BY branch_code"""

UNUSUAL_BRANCH_DAYS = f"""
WITH daily AS (
    SELECT branch_code, {CHECKOUT_DATE} AS d, count(*) AS n FROM checkouts
    WHERE branch_code IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
), grid AS (
    SELECT branch_code, DATE '2018-01-01' + CAST(unnest(range(365)) AS INTEGER) AS today
    FROM (SELECT DISTINCT branch_code FROM daily)
), compared AS (
    SELECT g.branch_code, today, coalesce(max(n) FILTER (weeks = 0), 0) AS checkout_count,
           coalesce(sum(n) FILTER (weeks > 0), 0) / 8 AS expected_count
    FROM (SELECT *, CAST(unnest(range(9)) AS INTEGER) AS weeks FROM grid) g
    LEFT JOIN daily ON daily.branch_code = g.branch_code AND d = today - 7 * weeks GROUP BY 1, 2
)
SELECT branch_code, {date_to_day_sql("today")} AS report_day, checkout_count, expected_count,
       CASE WHEN checkout_count > expected_count THEN 'high' ELSE 'low' END AS direction
FROM compared
WHERE pow(checkout_count - expected_count, 2) > 9 * (expected_count + 1)
  AND abs(checkout_count - expected_count) > expected_count / 2"""
