"""DuckDB reference queries for the fact plans."""

from tideload.plans.shared_sql import (
    KNOWN_STATUSES,
    NOW,
    OVERLAP,
    REQUESTED_POLICIES,
    changed_since_sql,
    watermark_sql,
    merge_policies_sql,
)

_WATERMARK = watermark_sql("DELTA_MAIN")

PARTITIONED_FACT_MERGE = f"""
WITH delta AS (SELECT * FROM policies WHERE {changed_since_sql(_WATERMARK)}),
merged AS (
    SELECT *, policy_id IN (SELECT policy_id FROM delta) AS touched,
           policy_id IN (SELECT policy_id FROM policy_fact) AS known
    FROM ({merge_policies_sql("policy_fact", "delta")}))
SELECT coalesce(strftime(signed_at, '%Y-%m'), 'none') AS signed_month, count(*) AS row_count,
       coalesce(sum(premium), 0) AS premium_total,
       count(*) FILTER (touched AND known) AS rows_updated,
       count(*) FILTER (NOT known) AS rows_inserted, bool_or(touched) AS rewritten
FROM merged GROUP BY ALL
"""

VALIDATED_FEED_MERGE = f"""
WITH delta AS (
    SELECT * FROM policy_versions
    WHERE committed_at >= {_WATERMARK} AND committed_at < {NOW}
      AND policy_id IS NOT NULL AND changed_at IS NOT NULL
      AND (premium IS NULL OR premium >= 0)
      AND (product_code IS NULL OR length(product_code) <= 30)
      AND (policy_status IS NULL OR policy_status IN {KNOWN_STATUSES})
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, version_id DESC) = 1
)
{merge_policies_sql("policy_fact", "delta")}
"""

CLAIM_FACT_REFRESH = f"""
SELECT claim_no, policy_id, claim_status, reserve, count(activity_id) AS activity_count,
       coalesce(sum(amount), 0) AS amount_total
FROM claims c LEFT JOIN claim_activities a USING (claim_no)
WHERE claim_no <> ''
GROUP BY ALL
HAVING bool_or({changed_since_sql(_WATERMARK, column="c.changed_at")}
               OR {changed_since_sql(_WATERMARK, column="a.changed_at")})
"""

REBUILD_FACT_AS_OF = """
SELECT DISTINCT policy_id, last_value(premium) OVER history AS premium,
       first_value(signed_at) OVER history AS signed_at,
       last_value(agent_id) OVER history AS agent_id,
       first_value(product_code) OVER history AS product_code,
       last_value(policy_status) OVER history AS policy_status,
       min(changed_at) OVER history AS first_changed_at,
       max(changed_at) OVER history AS last_changed_at, count(*) OVER history AS version_count
FROM (SELECT DISTINCT * FROM policy_versions)
WHERE committed_at < TIMESTAMP '2025-09-06 02:00:00'
  AND policy_id IS NOT NULL AND changed_at IS NOT NULL
WINDOW history AS (PARTITION BY policy_id ORDER BY changed_at, version_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

MERGE_PREVIEW = f"""
WITH compared AS (
    SELECT p.policy_id, coalesce({changed_since_sql(_WATERMARK)}, false) AS in_window,
           p.policy_id IN ({REQUESTED_POLICIES}) AS requested, f.policy_id IS NULL AS is_new,
           concat_ws(',', if(p.premium IS DISTINCT FROM f.premium, 'premium', NULL),
                     if(p.policy_status IS DISTINCT FROM f.policy_status, 'policy_status', NULL),
                     if(p.agent_id IS DISTINCT FROM f.agent_id, 'agent_id', NULL)) AS differing,
           coalesce(p.premium, 0)::DECIMAL(38,2) - coalesce(f.premium, 0) AS premium_change
    FROM policies p LEFT JOIN policy_fact f ON p.policy_id = f.policy_id)
SELECT policy_id, in_window, requested,
       CASE WHEN is_new THEN 'INSERT' WHEN differing <> '' THEN 'CHANGE' ELSE 'TOUCH' END AS action,
       if(is_new, NULL, nullif(differing, '')) AS changed_columns, premium_change
FROM compared WHERE in_window OR requested
"""

RECONCILE_FACT = f"""
SELECT * FROM (
    SELECT coalesce(p.policy_id, f.policy_id) AS policy_id,
           CASE WHEN f.policy_id IS NULL THEN 'MISSING'
                WHEN p.policy_id IS NULL THEN 'DELETED'
                WHEN p.premium IS DISTINCT FROM f.premium OR p.agent_id IS DISTINCT FROM f.agent_id
                  OR p.policy_status IS DISTINCT FROM f.policy_status THEN 'STALE'
                WHEN p.signed_at IS DISTINCT FROM f.signed_at
                  OR p.product_code IS DISTINCT FROM f.product_code THEN 'FROZEN' END AS finding,
           p.premium AS source_premium, f.premium AS fact_premium,
           coalesce(changed_at >= {_WATERMARK} - {OVERLAP}, false) AS due
    FROM policies p FULL JOIN policy_fact f ON p.policy_id = f.policy_id)
WHERE finding IS NOT NULL
"""

_TOTALS = """
    SELECT date_trunc('month', signed_at)::DATE AS signed_month, product_code,
           count(*) AS size, sum(premium) AS total
"""

RECONCILE_TOTALS = f"""
SELECT coalesce(s.signed_month, f.signed_month) AS signed_month,
       coalesce(s.product_code, f.product_code) AS product_code,
       coalesce(s.size, 0) AS source_rows, coalesce(f.size, 0) AS fact_rows,
       coalesce(s.total, 0) AS source_premium, coalesce(f.total, 0) AS fact_premium,
       source_rows = fact_rows AND source_premium = fact_premium AS balanced
FROM ({_TOTALS} FROM policies GROUP BY ALL) s
FULL JOIN ({_TOTALS} FROM policy_fact GROUP BY ALL) f
  ON s.signed_month IS NOT DISTINCT FROM f.signed_month
 AND s.product_code IS NOT DISTINCT FROM f.product_code
"""

SALES_SUMMARY_LOAD = f"""
WITH delta AS (
    SELECT * FROM policies WHERE {changed_since_sql(_WATERMARK)} OR policy_id IN ({REQUESTED_POLICIES})),
signed AS (
    SELECT *, 1 AS sign FROM ({merge_policies_sql("policy_fact", "delta")})
    UNION ALL SELECT *, -1 FROM policy_fact)
SELECT agent_id, product_code, policy_status, count(*) FILTER (sign = 1) AS policy_count,
       coalesce(sum(premium) FILTER (sign = 1), 0) AS premium_total,
       sum(sign)::BIGINT AS count_change,
       coalesce(sum(if(sign = 1, premium, -premium)), 0) AS premium_change
FROM signed GROUP BY ALL HAVING policy_count > 0
"""

POLICY_HISTORY_LOAD = """
WITH states AS (
    SELECT policy_id, changed_at AS valid_from, premium, policy_status, agent_id
    FROM policy_versions WHERE policy_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY policy_id, changed_at ORDER BY version_id DESC) = 1),
starts AS (
    SELECT * FROM states WINDOW life AS (PARTITION BY policy_id ORDER BY valid_from)
    QUALIFY row_number() OVER life = 1 OR premium IS DISTINCT FROM lag(premium) OVER life
         OR policy_status IS DISTINCT FROM lag(policy_status) OVER life
         OR agent_id IS DISTINCT FROM lag(agent_id) OVER life)
SELECT policy_id, valid_from,
       lead(valid_from) OVER (PARTITION BY policy_id ORDER BY valid_from) AS valid_to,
       premium, policy_status, agent_id
FROM starts
"""
