"""Expected results of the scheduling plans, in DuckDB SQL."""

_LATEST_FINISH_AGGREGATES = """
    max(finished_at) FILTER (finished_process = 'HOURLY_FEED') AS last_required,
    max(finished_at) FILTER (finished_process = 'CORE_EXPORT') AS last_trigger,
    max(finished_at) FILTER (finished_process = 'MART_BUILD') AS last_consumer
"""

_IS_READY = """(last_required IS NOT NULL AND last_trigger IS NOT NULL
             AND (last_consumer IS NULL OR last_consumer < last_trigger))"""

_COMPLETIONS_WITH_DAY = """
    SELECT *, finished_at::DATE AS finish_day FROM completions
    WHERE waiting_process IS NOT NULL AND finished_at IS NOT NULL
"""

_DEPENDENCY_EDGES = """
    SELECT DISTINCT waiting_process, finished_process FROM completions
    WHERE waiting_process IS NOT NULL AND finished_process IS NOT NULL
"""

READINESS_CHECK = f"""
SELECT waiting_process, {_LATEST_FINISH_AGGREGATES}, if({_IS_READY}, 'T', 'N') AS flag
FROM (SELECT * REPLACE (if(finished_at::DATE = '2025-09-15', finished_at, NULL) AS finished_at)
      FROM completions WHERE waiting_process IS NOT NULL)
GROUP BY waiting_process
"""

READINESS_HISTORY = f"""
SELECT waiting_process, finish_day, {_LATEST_FINISH_AGGREGATES}, if({_IS_READY}, 'T', 'N') AS flag,
       CASE WHEN {_IS_READY} THEN 'READY' WHEN last_required IS NULL THEN 'NO_REQUIRED'
            WHEN last_trigger IS NULL THEN 'NO_TRIGGER' ELSE 'ALREADY_RAN' END AS reason
FROM ({_COMPLETIONS_WITH_DAY}) GROUP BY waiting_process, finish_day
"""

READINESS_INTERVALS = f"""
WITH instants AS (
    SELECT waiting_process, finish_day, instant, {_LATEST_FINISH_AGGREGATES}, {_IS_READY} AS ready
    FROM (SELECT DISTINCT waiting_process, finish_day, finished_at AS instant FROM ({_COMPLETIONS_WITH_DAY}))
    JOIN ({_COMPLETIONS_WITH_DAY}) USING (waiting_process, finish_day)
    WHERE finished_at <= instant GROUP BY waiting_process, finish_day, instant),
turns AS (
    SELECT * FROM instants
    QUALIFY ready <> lag(ready, 1, false)
                     OVER (PARTITION BY waiting_process, finish_day ORDER BY instant)),
stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY waiting_process, finish_day ORDER BY instant) AS ends
    FROM turns)
SELECT waiting_process, instant AS ready_from,
       coalesce(ends, finish_day + INTERVAL 1 DAY) AS ready_until, ends IS NOT NULL AS consumed
FROM stretches WHERE ready
"""

LATEST_COMPLETIONS = f"""
SELECT waiting_process, finished_process, finish_day, max(finished_at) AS last_finished_at
FROM ({_COMPLETIONS_WITH_DAY}) WHERE finished_process IS NOT NULL GROUP BY ALL
"""

BLOCKED_PROCESSES = f"""
WITH RECURSIVE blocked(process_name, hops, blocker) USING KEY (process_name) AS (
    SELECT process_name, 0, process_name FROM load_control WHERE process_status <> 'COMPLETED'
    UNION ALL
    SELECT waiting_process, min(hops) + 1, min(blocker)
    FROM blocked JOIN ({_DEPENDENCY_EDGES}) ON finished_process = process_name
    WHERE waiting_process NOT IN (SELECT process_name FROM recurring.blocked)
    GROUP BY waiting_process)
SELECT * FROM blocked
"""

EFFECTIVE_WATERMARKS = f"""
WITH RECURSIVE reaches AS (
    SELECT process_name, last_success_run AS own_mark, process_name AS reached FROM load_control
    UNION
    SELECT process_name, own_mark, finished_process
    FROM reaches JOIN ({_DEPENDENCY_EDGES}) ON waiting_process = reached)
SELECT r.process_name, own_mark, last_success_run AS effective_mark, reached AS limited_by
FROM reaches r JOIN load_control c ON c.process_name = reached
QUALIFY row_number() OVER (PARTITION BY r.process_name ORDER BY last_success_run, reached) = 1
"""
