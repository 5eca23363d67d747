"""Expected results of the reload request plans, in DuckDB SQL."""

from tideload.plans.shared_sql import BATCH_SOURCE_ROWS, NOW

_BATCHES = "('BATCH_1', 'BATCH_2', 'BATCH_3')"

_HAS_SOURCE_ROW = f"""EXISTS (
    SELECT 1 FROM ({BATCH_SOURCE_ROWS}) s
    WHERE s.batch_name = r.batch_name AND s.table_source = r.table_source
      AND s.record_id = r.record_id)"""

ENQUEUE_REQUESTS = f"""
SELECT * FROM reload_requests
UNION ALL
SELECT DISTINCT 'BATCH_1', 'POLICIES', policy_id, 'PENDING', 'operator', {NOW} FROM claims
WHERE claim_status IN ('OPEN', 'REOPENED') AND policy_id IS NOT NULL
  AND policy_id NOT IN (SELECT record_id FROM reload_requests WHERE table_source = 'POLICIES')
"""

COMPLETE_REQUESTS = f"""
SELECT table_source, record_id, batch_name,
       if(batch_name = 'BATCH_1', closed, status) AS status_one_batch,
       if(batch_name IN {_BATCHES}, closed, status) AS status_listed_batches, closed AS status_all
FROM (SELECT *, if(status = 'PENDING', 'COMPLETED', status) AS closed FROM reload_requests)
"""

COMPLETE_SERVED_REQUESTS = f"""
SELECT * REPLACE (
    if(status = 'PENDING' AND requested_at <= {NOW} AND {_HAS_SOURCE_ROW}, 'COMPLETED', status) AS status)
FROM reload_requests r
"""

REQUEST_BACKLOG = f"""
WITH judged AS (
    SELECT *, CASE WHEN right_batch IS NULL THEN 'UNKNOWN_SOURCE'
                   WHEN right_batch <> batch_name THEN 'WRONG_BATCH'
                   WHEN {_HAS_SOURCE_ROW} THEN 'SERVABLE' ELSE 'NO_ROW' END AS verdict
    FROM reload_requests r
    LEFT JOIN (VALUES ('POLICIES', 'BATCH_1'), ('CLAIM_ACTIVITIES', 'BATCH_2'),
                      ('POLICYHOLDERS', 'BATCH_3')) routes(table_source, right_batch)
    USING (table_source)
    WHERE status = 'PENDING')
SELECT batch_name, table_source, verdict, count(*) AS request_count,
       min(requested_at) AS oldest_request,
       verdict <> 'SERVABLE' AND batch_name IN {_BATCHES} AS lost_at_close
FROM judged GROUP BY ALL
"""
