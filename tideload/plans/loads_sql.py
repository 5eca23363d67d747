"""Expected results of the incremental load plans, in DuckDB SQL."""

from tideload.plans.shared_sql import (
    BATCH_SOURCE_ROWS,
    CHUNK_UPPER_BOUND,
    NEXT_MORNING,
    NOW,
    OVERLAP,
    REQUESTED_POLICIES,
    changed_since_sql,
    watermark_sql,
    merge_policies_sql,
)

_WATERMARK = watermark_sql("DELTA_MAIN")

_MANUALLY_STAGED_KEYS = """
    SELECT number_id AS policy_id FROM staged_keys
    WHERE staging_kind = 'SOURCE' AND table_source = 'POLICIES' AND number_id IS NOT NULL
"""

_IS_REQUESTED = """EXISTS (
    SELECT 1 FROM reload_requests r
    WHERE r.status = 'PENDING' AND r.batch_name = s.batch_name
      AND r.table_source = s.table_source AND r.record_id = s.record_id)"""

INCREMENTAL_LOAD = f"""
WITH delta AS (
    SELECT policies.* FROM policies JOIN load_control ON process_name = 'DELTA_MAIN'
    WHERE chunk_days >= 0 AND ({changed_since_sql("last_success_run", CHUNK_UPPER_BOUND)}
                               OR policy_id IN ({REQUESTED_POLICIES})))
{merge_policies_sql("policy_fact", "delta")}
"""

INCREMENTAL_LOAD_RESTART = f"""
WITH night AS (
    SELECT * FROM policies WHERE {changed_since_sql(_WATERMARK)} OR policy_id IN ({REQUESTED_POLICIES})),
morning AS (
    SELECT * FROM policies
    WHERE {changed_since_sql(_WATERMARK, NEXT_MORNING)} OR policy_id IN ({REQUESTED_POLICIES})),
unclosed AS ({merge_policies_sql("policy_fact", "night")})
{merge_policies_sql("unclosed", "morning", NEXT_MORNING)}
"""

BUCKETED_INCREMENTAL_LOAD = f"""
WITH night AS (
    SELECT * FROM policies WHERE {changed_since_sql(_WATERMARK)} OR policy_id IN ({REQUESTED_POLICIES})),
morning AS (SELECT * FROM policies WHERE {changed_since_sql(NOW, NEXT_MORNING)}),
closed AS ({merge_policies_sql("policy_fact", "night")})
{merge_policies_sql("closed", "morning", NEXT_MORNING)}
"""

CONSECUTIVE_NIGHTLY_LOADS = f"""
WITH nights AS (
    SELECT night, lag(night) OVER (ORDER BY night) AS night_before
    FROM (SELECT {NOW} + to_days(unnest([-2, -1, 0, 1])) AS night)),
staged AS (
    SELECT policy_id, night FROM policies JOIN nights
      ON {changed_since_sql(f"coalesce(night_before, {_WATERMARK})", "night")}
    UNION
    SELECT record_id, min(night) FROM reload_requests JOIN nights ON requested_at <= night
    WHERE status = 'PENDING' AND table_source = 'POLICIES' AND batch_name = 'BATCH_1'
    GROUP BY record_id),
delta AS (
    SELECT policies.*, min(night) AS first_night, max(night) AS last_night
    FROM policies JOIN staged USING (policy_id) GROUP BY ALL)
SELECT * FROM policy_fact ANTI JOIN delta USING (policy_id)
UNION ALL
SELECT policy_id, d.premium, f.signed_at, d.agent_id, f.product_code, d.policy_status,
       f.inserted_at, last_night
FROM policy_fact f JOIN delta d USING (policy_id)
UNION ALL
SELECT policy_id, premium, signed_at, agent_id, product_code, policy_status, first_night,
       nullif(last_night, first_night)
FROM delta ANTI JOIN policy_fact USING (policy_id)
"""

SEEDED_INITIAL_LOAD = f"""
WITH delta AS (
    SELECT * FROM policies WHERE policy_id IN ({_MANUALLY_STAGED_KEYS} UNION SELECT policy_id FROM claims))
{merge_policies_sql("policy_fact", "delta")}
"""

BACKFILL_LOAD = f"""
WITH runs AS (
    SELECT row_number() OVER (ORDER BY mark)::INT AS run_no, mark - {OVERLAP} AS extract_from,
           least({NOW}, mark + INTERVAL 180 DAY) AS extract_to
    FROM (SELECT unnest(range({watermark_sql("HISTORY_LOAD")}, {NOW}, INTERVAL 180 DAY)) AS mark)),
staged AS (
    SELECT run_no, premium, run_no = min(run_no) OVER (PARTITION BY policy_id) AS is_new
    FROM (SELECT *, policy_id IN ({REQUESTED_POLICIES}) AS requested FROM policies)
    JOIN runs ON (changed_at >= extract_from AND changed_at < extract_to)
              OR (run_no = 1 AND requested)),
counted AS (
    SELECT run_no, extract_from, extract_to, count(*) FILTER (is_new) AS rows_inserted,
           count(*) FILTER (NOT is_new) AS rows_updated, sum(premium) FILTER (is_new) AS added
    FROM runs LEFT JOIN staged USING (run_no) GROUP BY ALL)
SELECT * EXCLUDE (added), (sum(rows_inserted) OVER so_far)::BIGINT AS fact_rows,
       coalesce(sum(added) OVER so_far, 0) AS fact_premium
FROM counted WINDOW so_far AS (ORDER BY run_no)
"""

PER_BATCH_LOAD = f"""
WITH taken AS (
    SELECT DISTINCT table_source, record_id, {CHUNK_UPPER_BOUND} AS stamp
    FROM ({BATCH_SOURCE_ROWS}) s JOIN load_control ON process_name = batch_name
    WHERE chunk_days <> -1 AND record_id IS NOT NULL
      AND ({changed_since_sql("last_success_run", CHUNK_UPPER_BOUND)} OR {_IS_REQUESTED})),
staging AS (
    SELECT table_source, number_id AS record_id, extracted_at
    FROM staged_keys WHERE staging_kind = 'SOURCE')
SELECT table_source, record_id, coalesce(stamp, extracted_at) AS extracted_at
FROM staging FULL JOIN taken USING (table_source, record_id)
"""

EXTRACT_BATCHES = f"""
SELECT DISTINCT batch_name, table_source, record_id, target_run AS extracted_at
FROM ({BATCH_SOURCE_ROWS}) s JOIN load_control ON process_name = 'WEEKLY_CATCHUP'
WHERE chunk_days <> -1 AND record_id IS NOT NULL
  AND ({changed_since_sql("last_success_run", "target_run")} OR {_IS_REQUESTED})
"""

MERGE_STAGED_POLICIES = f"""
WITH staged AS (SELECT DISTINCT * FROM ({_MANUALLY_STAGED_KEYS})),
delta AS (SELECT * FROM policies SEMI JOIN staged USING (policy_id)),
merged AS ({merge_policies_sql("policy_fact", "delta")})
SELECT *, CASE WHEN policy_id NOT IN (SELECT policy_id FROM policies) THEN 'GONE'
               WHEN policy_id IN (SELECT policy_id FROM policy_fact) THEN 'UPDATE'
               ELSE 'INSERT' END AS action
FROM staged LEFT JOIN merged USING (policy_id)
"""

REPAIR_FACT_BY_RELOAD = f"""
WITH broken AS (
    SELECT p.policy_id, p.changed_at, p.premium, f.premium AS old_premium,
           p.policy_id NOT IN (
               SELECT record_id FROM reload_requests WHERE table_source = 'POLICIES') AS queued
    FROM policies p LEFT JOIN policy_fact f ON p.policy_id = f.policy_id
    WHERE f.policy_id IS NULL OR p.premium IS DISTINCT FROM f.premium
       OR p.policy_status IS DISTINCT FROM f.policy_status
       OR p.agent_id IS DISTINCT FROM f.agent_id),
reloaded AS (
    SELECT *, queued OR policy_id IN ({REQUESTED_POLICIES})
              OR coalesce({changed_since_sql(_WATERMARK)}, false) AS repaired
    FROM broken)
SELECT policy_id, queued, repaired, if(repaired, premium, old_premium) AS fact_premium FROM reloaded
"""
