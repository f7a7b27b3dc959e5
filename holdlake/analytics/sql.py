"""What each analysis returns, in DuckDB SQL. The tests compare the two."""

from holdlake.functions.sql import CHECKOUT_DATE, date_to_day_sql, day_to_date_sql
from holdlake.operators.sql import COLUMNS, RECOVERED_ROWS
from holdlake.plans.sql import USABLE_REQUESTS

DATED_HOLDS = f"""
SELECT *, {day_to_date_sql("date_hold_placed")} AS placed, {day_to_date_sql("date_available")} AS shelved,
       {day_to_date_sql("date_inactive")} AS closed
FROM hold_history"""

WAITED_HOLDS = f"""
SELECT *, shelved - placed AS wait_days FROM ({DATED_HOLDS}) WHERE shelved >= placed"""

DATED_CHECKOUTS = (
    f"SELECT *, {CHECKOUT_DATE} AS lent FROM checkouts WHERE lent IS NOT NULL"
)

_FILLED_IN_2018 = """
SELECT substr(pickup_library, 1, 6) AS branch_code,
       coalesce(substr(item_type, 1, 20), '') AS item_type
FROM hold_history
WHERE inactive_reason = 'FILLED' AND date_inactive BETWEEN 20180101 AND 20181231"""

_LENT_IN_2018 = """
SELECT * FROM checkouts WHERE checkout_time BETWEEN 20180101000000 AND 20181231235959"""

HOLD_SHARE_BY_BRANCH_TYPE = f"""
WITH h AS (SELECT branch_code, item_type, count(*) AS n FROM ({_FILLED_IN_2018}) GROUP BY 1, 2),
c AS (
    SELECT coalesce(substr(branch_code, 1, 6), '') AS branch_code,
           coalesce(substr(item_type, 1, 20), '') AS item_type, count(*) AS n
    FROM ({_LENT_IN_2018}) JOIN catalog_copies USING (item_id) GROUP BY 1, 2
)
SELECT branch_code, item_type, coalesce(h.n, 0) AS filled_holds,
       coalesce(c.n, 0) AS checkout_count, coalesce(h.n, 0) / c.n AS hold_share
FROM h FULL JOIN c USING (branch_code, item_type)"""

RUN_ANALYSIS_REQUESTS = f"""
WITH asked AS ({USABLE_REQUESTS}), events AS (
    SELECT request_id, pickup_library AS branch, item_type AS kind, true AS is_hold,
           CASE WHEN shelved >= placed THEN shelved - placed END AS wait
    FROM asked JOIN ({DATED_HOLDS}) ON date_inactive BETWEEN first_day AND last_day
    WHERE inactive_reason = 'FILLED'
    UNION ALL
    SELECT request_id, branch_code, item_type, false, NULL
    FROM checkouts JOIN catalog_copies USING (item_id)
    JOIN asked ON checkout_time BETWEEN first_day * 1000000 AND last_day * 1000000 + 235959
), counted AS (
    SELECT request_id, coalesce(substr(branch, 1, 6), '') AS branch_code,
           coalesce(substr(kind, 1, 20), '') AS item_type, count(*) FILTER (is_hold) AS holds,
           count(*) FILTER (NOT is_hold) AS lent,
           (list(wait ORDER BY wait NULLS LAST))[(count(wait) + 1) // 2] AS median_wait
    FROM events GROUP BY GROUPING SETS ((1, 2, 3), (1, 3))
), copies AS (
    SELECT coalesce(substr(item_type, 1, 20), '') AS item_type, count(*) AS n
    FROM catalog_copies GROUP BY 1
)
SELECT request_id, branch_code, item_type, holds AS filled_holds, lent AS checkout_count,
       holds / nullif(lent, 0) AS hold_share,
       CASE WHEN branch_code IS NULL THEN coalesce(n, 0) END AS copy_count,
       lent / nullif(copy_count, 0) AS turnover, median_wait
FROM counted LEFT JOIN copies USING (item_type)"""

HOLD_SHARE_BY_YEAR = """
WITH counted AS (
    SELECT CAST(y AS INTEGER) AS report_year,
        (SELECT count(*) FROM hold_history WHERE inactive_reason = 'FILLED'
           AND date_inactive BETWEEN y * 10000 + 101 AND y * 10000 + 1231) AS filled_holds,
        (SELECT count(*) FROM checkouts JOIN catalog_copies USING (item_id)
         WHERE checkout_time BETWEEN y * 10000000000 + 101000000
                                 AND y * 10000000000 + 1231235959) AS checkout_count
    FROM range(2014, 2019) AS t(y)
)
SELECT *, lag(hold_share) OVER (ORDER BY report_year) AS previous_share
FROM (SELECT *, filled_holds / nullif(checkout_count, 0) AS hold_share FROM counted)"""

HOLD_SHARE_BY_AUDIENCE = f"""
WITH meanings AS (
    SELECT substr(item_type, 1, 20) AS clipped, audience, language_group FROM item_types
    QUALIFY row_number() OVER (PARTITION BY substr(item_type, 1, 20) ORDER BY item_type) = 1
), labelled AS (
    SELECT coalesce(audience, 'unknown') AS audience,
           coalesce(language_group, 'unknown') AS language_group, filled_holds AS f,
           checkout_count AS c
    FROM ({HOLD_SHARE_BY_BRANCH_TYPE}) LEFT JOIN meanings ON item_type = clipped
)
SELECT audience, language_group, CAST(coalesce(sum(f), 0) AS BIGINT) AS filled_holds,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS checkout_count,
       sum(f) / nullif(sum(c), 0) AS hold_share
FROM labelled GROUP BY CUBE (audience, language_group)"""

COLLECTION_TURNOVER = f"""
WITH h AS (SELECT item_type, count(*) AS filled FROM ({_FILLED_IN_2018}) GROUP BY 1),
c AS (
    SELECT coalesce(substr(item_type, 1, 20), '') AS item_type,
           count(DISTINCT i.item_id) AS copies, count(DISTINCT k.item_id) AS lent,
           count(k.item_id) AS loans
    FROM catalog_copies i LEFT JOIN ({_LENT_IN_2018}) k ON i.item_id = k.item_id GROUP BY 1
)
SELECT item_type, coalesce(copies, 0) AS copy_count, coalesce(lent, 0) AS lent_copies,
       coalesce(loans, 0) AS checkout_count, coalesce(filled, 0) AS filled_holds,
       loans / copies AS turnover, coalesce(filled, 0) / nullif(loans, 0) AS hold_share
FROM c FULL JOIN h USING (item_type)"""

FLOATING_CANDIDATES = f"""
WITH shares AS ({HOLD_SHARE_BY_BRANCH_TYPE})
SELECT item_type, branch_code, checkout_count, hold_share,
       checkout_count - filled_holds AS browsed_checkouts,
       row_number() OVER (PARTITION BY item_type
                          ORDER BY checkout_count - filled_holds DESC, branch_code) AS priority
FROM shares
WHERE checkout_count > 0
  AND hold_share < (SELECT sum(filled_holds) / sum(checkout_count) FROM shares)
  AND item_type IN (SELECT substr(item_type, 1, 20) FROM item_types
                    WHERE language_group = 'other')"""

MATCH_HOLDS_TO_CHECKOUTS = f"""
WITH h AS (
    SELECT item_id, pickup_library, date_inactive, {day_to_date_sql("date_inactive")} AS closed,
           count(*) AS hold_count
    FROM live_holds
    WHERE inactive_reason = 'FILLED' AND item_id IS NOT NULL AND pickup_library IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT h.item_id, pickup_library, date_inactive, hold_count,
       count(checkout_time) AS matching_checkouts, min(checkout_time) AS first_checkout_time
FROM h LEFT JOIN ({DATED_CHECKOUTS}) k
  ON h.item_id = k.item_id AND branch_code = pickup_library AND lent BETWEEN closed AND closed + 2
WHERE closed IS NOT NULL GROUP BY 1, 2, 3, 4"""

HOLDS_BY_YEAR_WITH_BACKUPS = f"""
SELECT CAST(date_inactive // 10000 AS INTEGER) AS report_year, pickup_library,
       count(*) AS hold_count, count(*) FILTER (inactive_reason = 'FILLED') AS filled_holds,
       count(*) FILTER (recovered) AS from_backups
FROM (SELECT {COLUMNS}, false AS recovered FROM hold_history
      UNION ALL SELECT {COLUMNS}, true FROM ({RECOVERED_ROWS}))
WHERE date_inactive BETWEEN 20140101 AND 20181231 GROUP BY 1, 2"""

MONTHLY_HOLD_TREND = f"""
WITH counts AS (
    SELECT pickup_library, date_inactive // 100 AS close_month, count(*) AS n FROM ({DATED_HOLDS})
    WHERE inactive_reason = 'FILLED' AND year(closed) BETWEEN 2014 AND 2018 GROUP BY 1, 2
), grid AS (
    SELECT pickup_library, 201401 + m // 12 * 100 + m % 12 AS close_month
    FROM (SELECT pickup_library, unnest(range(60)) AS m
          FROM (SELECT DISTINCT pickup_library FROM counts))
), series AS (
    SELECT pickup_library, close_month, coalesce(n, 0) AS filled_holds,
           CAST(sum(coalesce(n, 0)) OVER (PARTITION BY pickup_library, close_month // 100
                                          ORDER BY close_month) AS BIGINT) AS year_to_date,
           lag(coalesce(n, 0), 12) OVER (PARTITION BY pickup_library
                                         ORDER BY close_month) AS year_before
    FROM grid LEFT JOIN counts USING (pickup_library, close_month)
)
SELECT *, (filled_holds - year_before) / nullif(year_before, 0) AS growth FROM series"""

DAILY_HOLD_BACKLOG = f"""
WITH spans AS (SELECT pickup_library, placed, closed FROM ({DATED_HOLDS}) WHERE closed >= placed),
grid AS (
    SELECT pickup_library, DATE '2018-01-01' + CAST(unnest(range(365)) AS INTEGER) AS today
    FROM (SELECT DISTINCT pickup_library FROM spans)
)
SELECT pickup_library, {date_to_day_sql("today")} AS report_day,
       count(*) FILTER (placed = today) AS placed_holds,
       count(*) FILTER (closed = today) AS closed_holds,
       count(*) FILTER (placed <= today AND today < closed) AS open_holds
FROM grid JOIN spans USING (pickup_library) GROUP BY pickup_library, today"""

PEAK_SHELF_LOAD = f"""
WITH spans AS (SELECT pickup_library, shelved, closed FROM ({DATED_HOLDS}) WHERE closed >= shelved),
levels AS (
    SELECT pickup_library, d, sum(sum(step)) OVER w AS lying, lead(d) OVER w - d AS days
    FROM (SELECT pickup_library, shelved AS d, 1 AS step FROM spans
          UNION ALL SELECT pickup_library, closed + 1, -1 FROM spans)
    GROUP BY 1, 2 WINDOW w AS (PARTITION BY pickup_library ORDER BY d)
), peaks AS (
    SELECT * FROM levels QUALIFY lying = max(lying) OVER (PARTITION BY pickup_library)
)
SELECT pickup_library, CAST(lying AS BIGINT) AS peak_holds, {date_to_day_sql("min(d)")} AS first_peak_day,
       CAST(sum(days) AS BIGINT) AS peak_days,
       (SELECT CAST(sum(closed - shelved + 1) AS BIGINT) FROM spans
        WHERE spans.pickup_library = peaks.pickup_library) AS shelf_days
FROM peaks GROUP BY pickup_library, lying"""

HOLD_WAIT_TIMES = f"""
SELECT pickup_library, item_type, count(*) AS hold_count, avg(wait_days) AS mean_wait,
       list_sort(list(wait_days))[(count(*) + 1) // 2] AS median_wait,
       list_sort(list(wait_days))[(9 * count(*) + 9) // 10] AS p90_wait, max(wait_days) AS max_wait
FROM ({WAITED_HOLDS})
WHERE inactive_reason = 'FILLED' AND date_inactive BETWEEN 20180101 AND 20181231 GROUP BY 1, 2"""

_FITTING_PASSES = ",".join(f"""
levels{n} AS MATERIALIZED (
    SELECT item_type AS kind, avg(wait_days - effect) AS level
    FROM used JOIN effects{n} USING (pickup_library) GROUP BY 1
), effects{n + 1} AS MATERIALIZED (
    SELECT pickup_library, avg(wait_days - level) AS effect
    FROM used JOIN levels{n} ON item_type IS NOT DISTINCT FROM kind GROUP BY 1
)""" for n in range(10))

ADJUSTED_BRANCH_WAITS = f"""
WITH used AS MATERIALIZED (
    SELECT pickup_library, item_type, wait_days FROM ({WAITED_HOLDS})
    WHERE inactive_reason = 'FILLED' AND wait_days <= 730
), effects0 AS (SELECT DISTINCT pickup_library, CAST(0 AS DOUBLE) AS effect FROM used),
{_FITTING_PASSES}
SELECT pickup_library, count(*) AS hold_count, avg(wait_days) AS mean_wait,
       (SELECT avg(wait_days) FROM used) + effect AS adjusted_wait
FROM used JOIN effects10 USING (pickup_library) GROUP BY pickup_library, effect"""

PICKUP_OUTCOMES_BY_NOTICES = f"""
SELECT hold_type, override_flag,
       CASE WHEN pickup_notices IS NULL OR pickup_notices < 0 THEN 'unknown'
            WHEN pickup_notices > 2 THEN '3+'
            ELSE CAST(pickup_notices AS VARCHAR) END AS notice_band,
       count(*) AS hold_count, count(*) FILTER (inactive_reason = 'FILLED') AS filled_holds,
       count(*) FILTER (inactive_reason = 'FILLED') / count(*) AS pickup_rate,
       avg(closed - shelved) AS mean_shelf_days
FROM ({DATED_HOLDS}) WHERE closed >= shelved GROUP BY 1, 2, 3"""

OPEN_HOLD_QUEUES = f"""
SELECT item_id, pickup_library, date_hold_placed,
       rank() OVER (PARTITION BY item_id ORDER BY date_hold_placed) AS queue_place,
       count(*) OVER (PARTITION BY item_id) AS queue_length,
       DATE '2019-05-01' - {day_to_date_sql("date_hold_placed")} AS days_waiting
FROM live_holds
WHERE coalesce(date_inactive, 0) <= 0 AND item_id IS NOT NULL
  AND {day_to_date_sql("date_hold_placed")} <= DATE '2019-05-01'"""

TIME_TO_FILL_CURVE = f"""
WITH lives AS (
    SELECT item_type, date_inactive > 0 AND inactive_reason = 'FILLED' AS filled,
           CASE WHEN date_inactive > 0 THEN {day_to_date_sql("date_inactive")} ELSE DATE '2019-05-01' END
               - {day_to_date_sql("date_hold_placed")} AS wait_days
    FROM live_holds JOIN catalog_copies USING (item_id)
), steps AS (
    SELECT item_type, wait_days,
           CAST(sum(count(*)) OVER (PARTITION BY item_type ORDER BY wait_days DESC) AS BIGINT)
               AS at_risk,
           count(*) FILTER (filled) AS filled_holds
    FROM lives WHERE wait_days >= 0 GROUP BY 1, 2
)
SELECT *, product(1 - filled_holds / at_risk) OVER (PARTITION BY item_type ORDER BY wait_days)
              AS unfilled_share
FROM steps WHERE filled_holds > 0"""

CHECKOUT_HOUR_PROFILE = f"""
SELECT branch_code, CAST(isodow(lent) AS INTEGER) AS weekday_no,
       CAST(checkout_time // 10000 % 100 AS INTEGER) AS hour_of_day, count(*) AS checkout_count,
       count(*) / sum(count(*)) OVER (PARTITION BY branch_code) AS branch_share
FROM ({DATED_CHECKOUTS}) GROUP BY 1, 2, 3"""

TOP_ITEMS_PER_BRANCH = f"""
SELECT branch_code,
       row_number() OVER (PARTITION BY branch_code ORDER BY count(*) DESC, item_id) AS item_rank,
       item_id, item_type, count(*) AS checkout_count,
       count(*) / sum(count(*)) OVER (PARTITION BY branch_code) AS branch_share
FROM ({_LENT_IN_2018}) JOIN catalog_copies USING (item_id)
GROUP BY branch_code, item_id, item_type QUALIFY item_rank <= 10"""

IDLE_COPIES = f"""
SELECT item_id, item_type, max(checkout_time) FILTER (year(lent) < 2018) AS last_checkout_time,
       count(*) FILTER (year(lent) > 2018) AS later_checkouts
FROM catalog_copies
ANTI JOIN ({_LENT_IN_2018}) USING (item_id)
ANTI JOIN (SELECT item_id FROM live_holds WHERE coalesce(date_inactive, 0) <= 0) USING (item_id)
LEFT JOIN ({DATED_CHECKOUTS}) USING (item_id)
GROUP BY item_id, item_type"""

_LOANS_AND_MOVES = f"""
loans AS MATERIALIZED (
    SELECT item_id, branch_code, lead(branch_code) OVER w AS to_branch,
           lead(lent) OVER w - lent AS gap
    FROM (SELECT DISTINCT * FROM ({DATED_CHECKOUTS})
          WHERE item_id IS NOT NULL AND branch_code IS NOT NULL)
    WINDOW w AS (PARTITION BY item_id ORDER BY checkout_time, branch_code)
), moves AS MATERIALIZED (
    SELECT branch_code AS from_branch, to_branch, count(*) AS move_count,
           count(DISTINCT item_id) AS item_count, avg(gap) AS mean_gap_days
    FROM loans WHERE to_branch IS NOT NULL GROUP BY 1, 2
)"""

ITEM_MOVES_BETWEEN_BRANCHES = f"WITH {_LOANS_AND_MOVES} SELECT * FROM moves"

_PROJECTION_STEPS = ",".join(f"""
shares{n + 1} AS MATERIALIZED (
    SELECT coalesce(to_branch, branch_code) AS branch_code, sum(part * coalesce(chance, 1)) AS part
    FROM shares{n} LEFT JOIN chances ON branch_code = from_branch GROUP BY 1
)""" for n in range(20))

FLOATING_STOCK_PROJECTION = f"""
WITH {_LOANS_AND_MOVES}, chances AS MATERIALIZED (
    SELECT from_branch, to_branch, move_count / sum(move_count) OVER (PARTITION BY from_branch)
               AS chance
    FROM moves
), shares0 AS MATERIALIZED (
    SELECT branch_code,
           count(*) FILTER (to_branch IS NULL) / (SELECT count(DISTINCT item_id) FROM loans) AS part
    FROM loans GROUP BY 1
), {_PROJECTION_STEPS}
SELECT branch_code, shares0.part AS current_share, coalesce(shares20.part, 0) AS projected_share
FROM shares0 LEFT JOIN shares20 USING (branch_code)"""

BRANCH_EXCHANGE_GROUPS = f"""
WITH RECURSIVE {_LOANS_AND_MOVES}, partners AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT from_branch AS a, to_branch AS b, move_count FROM moves
          UNION ALL SELECT to_branch, from_branch, move_count FROM moves)
    WHERE a <> b GROUP BY a, b
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY sum(move_count) DESC, b) = 1
), links AS (SELECT a, b FROM partners UNION ALL SELECT b, a FROM partners),
reach(branch_code, member) AS (
    SELECT DISTINCT branch_code, branch_code FROM loans
    UNION SELECT branch_code, b FROM reach JOIN links ON member = a
)
SELECT branch_code, b AS main_partner, min(member) AS group_code, count(*) AS group_size
FROM reach LEFT JOIN partners ON branch_code = a GROUP BY 1, 2"""

EXACT_DISTINCT_ITEMS = f"""
SELECT branch_code, report_month, count(*) AS checkout_count,
       count(DISTINCT item_id) AS distinct_items
FROM (SELECT *, checkout_time // 100000000 AS report_month FROM ({DATED_CHECKOUTS}))
WHERE item_id IS NOT NULL AND branch_code IS NOT NULL GROUP BY ROLLUP (branch_code, report_month)"""
