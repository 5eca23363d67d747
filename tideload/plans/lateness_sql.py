"""DuckDB reference queries for the lateness plans."""

MISSED_CHANGES = """
WITH covered AS (
    SELECT version_id, policy_id, changed_at, committed_at,
           bool_or(committed_at <= run_timestamp) AS seen
    FROM policy_versions JOIN audit_log ON changed_at >= extract_from AND changed_at < extract_to
    WHERE process_name = 'DELTA_MAIN' AND step_name = 'EXTRACT POLICIES' AND status = 'SUCCESS'
      AND policy_id IS NOT NULL
    GROUP BY ALL)
SELECT * EXCLUDE (seen),
       coalesce(max(changed_at) FILTER (seen) OVER (PARTITION BY policy_id) > changed_at, false)
           AS healed
FROM covered QUALIFY NOT seen
"""

RELOAD_MISSED_CHANGES = f"""
SELECT DISTINCT policy_id, policy_id NOT IN (
    SELECT record_id FROM reload_requests WHERE table_source = 'POLICIES') AS queued
FROM ({MISSED_CHANGES}) WHERE NOT healed
"""

OVERLAP_SIZING = """
WITH lengths AS (SELECT unnest([0, 5, 15, 60, 240, 1440]) AS overlap_minutes),
nearby_runs AS (
    SELECT DISTINCT version_id, changed_at, committed_at,
           changed_at::DATE + INTERVAL 2 HOUR + to_days(unnest([0, 1, 2, 3])) AS run
    FROM policy_versions WHERE changed_at IS NOT NULL),
counted AS (
    SELECT overlap_minutes, count(*) FILTER (
               changed_at >= run - INTERVAL 24 HOUR - to_minutes(overlap_minutes)
               AND changed_at < run AND committed_at <= run) AS times
    FROM (SELECT *, unnest((SELECT list(overlap_minutes) FROM lengths)) AS overlap_minutes
          FROM nearby_runs)
    GROUP BY overlap_minutes, version_id)
SELECT overlap_minutes, count(*) FILTER (times = 0) AS missed,
       count(*) FILTER (times = 1) AS read_once, count(*) FILTER (times = 2) AS read_twice
FROM lengths LEFT JOIN counted USING (overlap_minutes) GROUP BY ALL
"""
