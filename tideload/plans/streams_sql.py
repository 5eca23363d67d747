"""Expected final state of the streaming plans, in DuckDB SQL."""

from tideload.plans.scheduling_sql import READINESS_HISTORY
from tideload.plans.shared_sql import OVERLAP, REQUESTED_POLICIES, merge_policies_sql

STREAM_CHANGED_KEYS = f"""
SELECT DISTINCT policy_id, changed_at FROM policy_versions
WHERE policy_id IS NOT NULL AND committed_at <= changed_at + {OVERLAP}
"""

STREAM_CHILD_CHANGES = """
SELECT claim_no, count(*) AS child_changes, max(changed_at) AS last_child_change,
       claim_no IN (SELECT claim_no FROM claims) AS has_parent
FROM claim_activities WHERE claim_no <> '' AND changed_at IS NOT NULL GROUP BY claim_no
"""

STREAM_FACT_UPSERT = """
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY changed_at, version_id) AS place,
           count(*) OVER (PARTITION BY policy_id) AS places
    FROM policy_versions WHERE policy_id IS NOT NULL AND changed_at IS NOT NULL),
origins AS (
    SELECT policy_id, signed_at, product_code FROM policy_fact
    UNION ALL
    SELECT policy_id, signed_at, product_code
    FROM versions ANTI JOIN policy_fact USING (policy_id) WHERE place = 1)
SELECT policy_id, premium, o.signed_at, agent_id, o.product_code, policy_status, changed_at
FROM versions JOIN origins o USING (policy_id) WHERE place = places
UNION ALL
SELECT * EXCLUDE (inserted_at, updated_at), NULL
FROM policy_fact ANTI JOIN versions USING (policy_id)
"""

STREAM_RELOAD_REQUESTS = f"""
WITH requested AS (SELECT record_id AS policy_id FROM ({REQUESTED_POLICIES})),
delta AS (SELECT * FROM policies SEMI JOIN requested USING (policy_id)),
merged AS ({merge_policies_sql("policy_fact", "delta")})
SELECT policy_id,
       CASE WHEN policy_id NOT IN (SELECT policy_id FROM policies) THEN 'NOT_FOUND'
            WHEN policy_id IN (SELECT policy_id FROM policy_fact) THEN 'UPDATED'
            ELSE 'INSERTED' END AS outcome,
       premium, signed_at, agent_id, product_code, policy_status
FROM requested LEFT JOIN merged USING (policy_id)
"""

STREAM_READINESS = f"SELECT * EXCLUDE (reason) FROM ({READINESS_HISTORY})"

STREAM_RUN_STATUS = """
SELECT process_name, max(log_id) AS last_log_id, last(step_name ORDER BY log_id) AS last_step,
       last(status ORDER BY log_id) AS last_status,
       last(run_timestamp ORDER BY log_id) AS last_seen_at,
       last(run_timestamp ORDER BY log_id) FILTER (closes) AS last_closed_at,
       count(*) FILTER (fails) AS failures,
       coalesce(last(fails ORDER BY log_id) FILTER (fails OR closes), false) AS failing
FROM (SELECT *, step_name = 'CLOSE RUN' AND status = 'COMPLETED' AS closes,
             status = 'FAILED' AS fails
      FROM audit_log)
GROUP BY process_name
"""

STREAM_ARCHIVE_BY_DAY = """
SELECT coalesce(strftime(finished_at, '%d-%m-%Y'), 'undated') AS folder_day, count(*) AS row_count,
       min(finished_at) AS first_finished_at, max(finished_at) AS last_finished_at
FROM completions GROUP BY ALL
"""

STREAM_LATE_PARENTS = f"""
SELECT activity_id, a.claim_no, c.claim_no IS NOT NULL AS has_parent, policy_id,
       CASE WHEN c.claim_no IS NULL THEN 'NO_PARENT'
            WHEN c.changed_at IS NULL OR a.changed_at IS NULL THEN 'UNDATED'
            WHEN c.changed_at <= a.changed_at THEN 'PARENT_FIRST'
            WHEN c.changed_at <= a.changed_at + {OVERLAP} THEN 'WITHIN_OVERLAP'
            ELSE 'LATE' END AS timing
FROM claim_activities a LEFT JOIN claims c ON a.claim_no = c.claim_no AND c.claim_no <> ''
"""

STREAM_DAY_DEADLINES = """
WITH ended(finish_day) AS (
    SELECT unnest(range(DATE '2025-08-27', max(finished_at)::DATE, INTERVAL 1 DAY))::DATE
    FROM completions),
heard AS (
    SELECT waiting_process, finished_at::DATE AS finish_day, true AS has_events,
           max(finished_at) FILTER (finished_process = 'HOURLY_FEED') AS last_required,
           max(finished_at) FILTER (finished_process = 'CORE_EXPORT') AS last_trigger,
           max(finished_at) FILTER (finished_process = 'MART_BUILD') AS last_consumer
    FROM completions GROUP BY ALL)
SELECT waiting_process, finish_day, has_events IS NULL AS silent, last_required, last_trigger,
       last_consumer,
       if(last_required IS NOT NULL AND last_trigger IS NOT NULL
          AND (last_consumer IS NULL OR last_consumer < last_trigger), 'T', 'N') AS flag
FROM (SELECT process_name AS waiting_process, finish_day FROM load_control, ended)
LEFT JOIN heard USING (waiting_process, finish_day)
"""
