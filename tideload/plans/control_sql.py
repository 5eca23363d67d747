"""DuckDB reference queries for the control plans."""

from tideload.plans.shared_sql import CHUNK_UPPER_BOUND, NOW, OVERLAP, changed_since_sql

_WITH_UPPER_BOUND = f"""
    SELECT *, if(chunk_days = -1, last_success_run + INTERVAL 1 SECOND, {CHUNK_UPPER_BOUND}) AS upto,
           CASE chunk_days WHEN -1 THEN 'SEEDED' WHEN 0 THEN 'DELTA' ELSE 'BACKFILL' END AS run_mode
    FROM load_control
"""

OPEN_RUNS = f"""
SELECT process_name, last_success_run, upto AS target_run, chunk_days,
       'IN_PROGRESS' AS process_status, {NOW} AS updated_at, 'loader' AS updated_by, run_mode,
       process_status <> 'COMPLETED' AS resumed, NULL AS error
FROM ({_WITH_UPPER_BOUND}) WHERE upto > last_success_run
UNION ALL
SELECT * EXCLUDE (upto), process_status <> 'COMPLETED', 'CLOCK_BEHIND'
FROM ({_WITH_UPPER_BOUND}) WHERE upto <= last_success_run
"""

CLOSE_RUNS = f"""
SELECT process_name, target_run AS last_success_run, target_run, chunk_days,
       'COMPLETED' AS process_status, {NOW} AS updated_at, 'loader' AS updated_by, NULL AS error
FROM load_control WHERE process_status = 'IN_PROGRESS' AND target_run IS NOT NULL
UNION ALL
SELECT *, 'INVALID_CLOSE'
FROM load_control WHERE process_status <> 'IN_PROGRESS' OR target_run IS NULL
"""

CONFIGURE_PROCESSES = f"""
SELECT process_name, last_success_run, if(stuck, NULL, target_run) AS target_run,
       if(seeded, 0, chunk_days) AS chunk_days,
       if(stuck, 'COMPLETED', process_status) AS process_status,
       if(stuck OR seeded, {NOW}, updated_at) AS updated_at,
       if(stuck OR seeded, 'operator', updated_by) AS updated_by
FROM (SELECT *, process_status = 'IN_PROGRESS' AND updated_at < {NOW} - INTERVAL 24 HOUR AS stuck,
             process_status = 'COMPLETED' AND chunk_days = -1 AS seeded
      FROM load_control)
UNION ALL
SELECT DISTINCT waiting_process, TIMESTAMP '2021-10-01', NULL::TIMESTAMP, 0, 'COMPLETED', {NOW},
       'operator'
FROM completions ANTI JOIN load_control ON waiting_process = process_name
WHERE waiting_process IS NOT NULL
"""

_LOGGED_WATERMARKS = """
    SELECT process_name, extract_to AS logged FROM audit_log o
    WHERE step_name = 'OPEN RUN' AND status = 'IN_PROGRESS' AND log_id < (
        SELECT max(log_id) FROM audit_log
        WHERE process_name = o.process_name AND step_name = 'CLOSE RUN' AND status = 'COMPLETED')
    QUALIFY log_id = max(log_id) OVER (PARTITION BY process_name)
"""

RESTORE_WATERMARKS = f"""
WITH openings AS ({_LOGGED_WATERMARKS})
SELECT process_name, coalesce(logged, last_success_run) AS last_success_run, target_run,
       coalesce(chunk_days, 0) AS chunk_days,
       coalesce(process_status, 'COMPLETED') AS process_status,
       if(logged IS NULL, updated_at, {NOW}) AS updated_at,
       if(logged IS NULL, updated_by, 'operator') AS updated_by
FROM load_control FULL JOIN (SELECT * FROM openings WHERE logged IS NOT NULL) USING (process_name)
"""

WATERMARK_DRIFT = f"""
SELECT process_name, logged AS logged_mark, last_success_run AS stored_mark,
       CASE WHEN stored_mark IS NULL THEN 'NO_ROW' WHEN stored_mark < logged THEN 'BEHIND_LOG'
            ELSE 'AHEAD_OF_LOG' END AS finding
FROM ({_LOGGED_WATERMARKS}) LEFT JOIN load_control USING (process_name)
WHERE logged IS NOT NULL AND logged IS DISTINCT FROM last_success_run
"""

READ_WATERMARKS = """
SELECT DISTINCT waiting_process AS process_name,
       coalesce(last_success_run, TIMESTAMP '1900-01-01') AS lenient_mark,
       last_success_run AS strict_mark,
       if(last_success_run IS NULL, 'MISSING_WATERMARK', NULL) AS strict_error
FROM completions LEFT JOIN load_control ON waiting_process = process_name
WHERE waiting_process IS NOT NULL
"""

ACTIVE_WINDOWS = f"""
SELECT process_name, last_success_run - {OVERLAP} AS extract_from, target_run AS extract_to,
       chunk_days = -1 AS seeded, if(process_status IS NULL, 'NO_ACTIVE_RUN', NULL) AS error
FROM (SELECT process_name FROM load_control UNION SELECT process_name FROM audit_log)
LEFT JOIN (SELECT * FROM load_control WHERE process_status = 'IN_PROGRESS') USING (process_name)
"""

ACTIVE_RUN_COUNTS = """
SELECT process_name, count(*) FILTER (process_status = 'IN_PROGRESS') AS active_runs
FROM load_control GROUP BY ALL
"""

PLAN_WINDOWS = f"""
WITH RECURSIVE windows AS (
    SELECT process_name, 1 AS window_no, run_mode, chunk_days, last_success_run AS mark, upto
    FROM ({_WITH_UPPER_BOUND})
    UNION ALL
    SELECT process_name, window_no + 1, run_mode, chunk_days, upto,
           least({NOW}, upto + to_days(chunk_days))
    FROM windows WHERE run_mode = 'BACKFILL' AND mark < upto AND upto < {NOW})
SELECT process_name, window_no, run_mode, if(mark < upto, mark - {OVERLAP}, NULL) AS extract_from,
       if(mark < upto, upto, NULL) AS extract_to, if(mark < upto, NULL, 'CLOCK_BEHIND') AS error
FROM windows
"""

PENDING_ROWS_PER_PROCESS = f"""
WITH counted AS (
    SELECT process_name, count(*) FILTER (changed_at < upto) AS next_rows, count(*) AS backlog_rows
    FROM ({_WITH_UPPER_BOUND}) JOIN policies ON {changed_since_sql("last_success_run")}
    WHERE chunk_days >= 0 AND last_success_run < {NOW} GROUP BY ALL)
SELECT process_name, coalesce(next_rows, 0) AS next_rows, coalesce(backlog_rows, 0) AS backlog_rows
FROM load_control LEFT JOIN counted USING (process_name)
"""
