"""DuckDB reference queries for the audit plans."""

from tideload.plans.control_sql import PENDING_ROWS_PER_PROCESS, PLAN_WINDOWS

_IS_OPEN_EVENT = "(step_name = 'OPEN RUN' AND status = 'IN_PROGRESS')"
_IS_MERGE_EVENT = "(step_name = 'MERGE FACT' AND status = 'COMPLETED')"
_IS_CLOSE_EVENT = "(step_name = 'CLOSE RUN' AND status = 'COMPLETED')"
_PROCESS_LOG_WINDOW = "(PARTITION BY process_name ORDER BY log_id)"

RUN_HISTORY = f"""
WITH numbered AS (
    SELECT *, sum({_IS_OPEN_EVENT}::INT) OVER {_PROCESS_LOG_WINDOW} AS run_no,
           sum({_IS_OPEN_EVENT}::INT) OVER (PARTITION BY process_name) AS runs
    FROM audit_log WHERE status <> 'WARNING')
SELECT min(log_id) AS open_log_id, process_name, first(run_timestamp ORDER BY log_id) AS started_at,
       last(run_timestamp ORDER BY log_id) AS ended_at,
       first(extract_from ORDER BY log_id) AS extract_from,
       first(extract_to ORDER BY log_id) AS extract_to,
       CASE WHEN bool_or({_IS_CLOSE_EVENT}) THEN 'COMPLETED' WHEN bool_or(status = 'FAILED') THEN 'FAILED'
            WHEN run_no < runs THEN 'ABANDONED' ELSE 'OPEN' END AS outcome,
       coalesce(sum(rows_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_extracted,
       coalesce(sum(rows_processed) FILTER ({_IS_MERGE_EVENT}), 0)::BIGINT AS rows_merged
FROM numbered WHERE run_no > 0 GROUP BY process_name, run_no, runs
"""

FAILURE_RECOVERY = f"""
WITH numbered AS (SELECT *, sum({_IS_CLOSE_EVENT}::INT) OVER {_PROCESS_LOG_WINDOW} AS closes FROM audit_log),
outages AS (
    SELECT min(log_id) AS first_log_id, process_name,
           first(run_timestamp ORDER BY log_id) AS failed_at,
           first(step_name ORDER BY log_id) AS failed_step,
           first(error_message ORDER BY log_id) AS error_message, count(*) AS failures, closes
    FROM numbered WHERE status = 'FAILED' GROUP BY process_name, closes)
SELECT o.* EXCLUDE (closes), c.run_timestamp AS recovered_at
FROM outages o LEFT JOIN (SELECT * FROM numbered WHERE {_IS_CLOSE_EVENT}) c
  ON c.process_name = o.process_name AND c.closes = o.closes + 1
"""

WINDOW_COVERAGE_GAPS = f"""
WITH loaded AS (SELECT * FROM audit_log WHERE {_IS_MERGE_EVENT} AND extract_from < extract_to)
SELECT process_name, a.extract_to AS gap_from, min(b.extract_from) AS gap_to
FROM loaded a JOIN loaded b USING (process_name)
WHERE b.extract_to > a.extract_to
GROUP BY ALL HAVING gap_to > gap_from
"""

STEP_DURATION_MODEL = f"""
WITH timed AS (
    SELECT *, run_timestamp < TIMESTAMP '2025-09-09' AS trains,
           (epoch_us(run_timestamp) - epoch_us(lag(run_timestamp) OVER {_PROCESS_LOG_WINDOW})) / 1e6 AS took
    FROM audit_log),
samples AS (
    SELECT * FROM timed
    WHERE took IS NOT NULL AND rows_processed IS NOT NULL AND (status = 'SUCCESS' OR {_IS_MERGE_EVENT})),
fitted AS (
    SELECT step_name, count(*) AS train_rows, count(DISTINCT rows_processed) > 1 AS varies,
           if(varies, regr_intercept(took, rows_processed), avg(took)) AS base_seconds,
           if(varies, regr_slope(took, rows_processed), 0) AS seconds_per_row
    FROM samples WHERE trains GROUP BY step_name)
SELECT step_name, train_rows, count(*) FILTER (NOT trains) AS test_rows, base_seconds,
       seconds_per_row,
       avg(abs(base_seconds + seconds_per_row * rows_processed - took)) FILTER (NOT trains)
           AS test_mae
FROM fitted JOIN samples USING (step_name) GROUP BY ALL
"""

LOAD_TIME_FORECAST = f"""
WITH price AS (
    SELECT sum(base_seconds) AS per_run, sum(seconds_per_row) AS per_row
    FROM ({STEP_DURATION_MODEL}) WHERE step_name IN ('EXTRACT POLICIES', 'MERGE FACT')
    HAVING count(*) = 2),
needs AS (
    SELECT process_name, count(*) FILTER (error IS NULL) AS runs_needed
    FROM ({PLAN_WINDOWS}) GROUP BY ALL)
SELECT *, (SELECT per_run * sign(runs_needed) + per_row * next_rows FROM price) AS next_seconds,
       (SELECT per_run * runs_needed + per_row * backlog_rows FROM price) AS catch_up_seconds
FROM ({PENDING_ROWS_PER_PROCESS}) JOIN needs USING (process_name)
"""

ROW_COUNT_ANOMALIES = """
WITH counts AS (
    SELECT *, run_timestamp < TIMESTAMP '2025-09-13' AS trains
    FROM audit_log WHERE status = 'SUCCESS' AND rows_processed IS NOT NULL),
centres AS (
    SELECT process_name, step_name, median(rows_processed::DOUBLE) AS expected_rows
    FROM counts WHERE trains GROUP BY ALL HAVING count(*) >= 5),
usual AS (
    SELECT process_name, step_name, expected_rows,
           median(abs(rows_processed - expected_rows)) AS spread
    FROM counts JOIN centres USING (process_name, step_name) WHERE trains GROUP BY ALL)
SELECT log_id, process_name, step_name, rows_processed, expected_rows, spread,
       abs(rows_processed - expected_rows) > 5 * spread AS anomalous
FROM counts LEFT JOIN usual USING (process_name, step_name) WHERE NOT trains
"""

ARCHIVE_BY_DAY = """
SELECT strftime(run_timestamp, '%d-%m-%Y') AS folder_day,
       if(run_timestamp < TIMESTAMP '2025-09-10 12:00:00', 1, 2) AS written_by,
       count(*) AS row_count, min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM audit_log GROUP BY folder_day, written_by
QUALIFY written_by = min(written_by) OVER (PARTITION BY folder_day)
"""
