"""Expected results of the load step previews, in DuckDB SQL."""

from tideload.plans.shared_sql import (
    CHUNK_UPPER_BOUND,
    NOW,
    REQUESTED_POLICIES,
    changed_since_sql,
)

_POLICIES_WITH_CONTROL = (
    "policies JOIN load_control ON process_name = 'DELTA_MAIN' AND chunk_days >= 0"
)
_IS_CHANGED = changed_since_sql("last_success_run", CHUNK_UPPER_BOUND)

CHANGED_ROWS = f"SELECT policies.* FROM {_POLICIES_WITH_CONTROL} WHERE {_IS_CHANGED}"

PENDING_REQUESTS = """
SELECT * FROM reload_requests
WHERE status = 'PENDING' AND table_source = 'POLICIES' AND batch_name = 'BATCH_1'
"""

MANUAL_REFRESH_KEYS = """
SELECT record_id FROM reload_requests SEMI JOIN policyholders ON holder_id = record_id
WHERE status = 'PENDING' AND table_source = 'POLICYHOLDERS' AND batch_name = 'BATCH_3'
"""

STAGED_ROWS = f"""
SELECT policies.* EXCLUDE (changed_at) FROM {_POLICIES_WITH_CONTROL}
WHERE {_IS_CHANGED} OR policy_id IN ({REQUESTED_POLICIES} AND requested_at <= {NOW})
"""

KEYS_TO_REFRESH = f"SELECT policy_id AS record_id FROM ({STAGED_ROWS})"
