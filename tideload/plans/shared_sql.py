"""DuckDB SQL fragments shared by the plans' expected-result queries."""

NOW = "TIMESTAMP '2025-09-16 02:00:00'"
NEXT_MORNING = "TIMESTAMP '2025-09-16 08:00:00'"
OVERLAP = "INTERVAL 15 MINUTE"

BATCH_SOURCE_ROWS = """
    SELECT 'BATCH_1' AS batch_name, 'POLICIES' AS table_source, policy_id AS record_id, changed_at
    FROM policies
    UNION ALL SELECT 'BATCH_2', 'CLAIM_ACTIVITIES', activity_id, changed_at FROM claim_activities
    UNION ALL SELECT 'BATCH_3', 'POLICYHOLDERS', holder_id, changed_at FROM policyholders
"""

REQUESTED_POLICIES = """
    SELECT record_id FROM reload_requests
    WHERE status = 'PENDING' AND table_source = 'POLICIES' AND batch_name = 'BATCH_1'
"""

KNOWN_STATUSES = "('QUOTED', 'ACTIVE', 'SUSPENDED', 'LAPSED', 'CANCELLED', 'EXPIRED')"

CHUNK_UPPER_BOUND = (
    f"if(chunk_days = 0, {NOW}, least({NOW}, last_success_run + to_days(chunk_days)))"
)


def watermark_sql(process: str) -> str:
    return (
        f"(SELECT last_success_run FROM load_control WHERE process_name = '{process}')"
    )


def changed_since_sql(
    watermark: str, upper_bound: str = NOW, column: str = "changed_at"
) -> str:
    return f"({column} >= {watermark} - {OVERLAP} AND {column} < {upper_bound})"


def merge_policies_sql(fact: str, delta: str, now: str = NOW) -> str:
    """Build a query for the result of upserting the ``delta`` relation into ``fact``."""
    return f"""
    SELECT * FROM {fact} ANTI JOIN {delta} USING (policy_id)
    UNION ALL
    SELECT policy_id, d.premium, f.signed_at, d.agent_id, f.product_code, d.policy_status,
           f.inserted_at, {now}
    FROM {fact} f JOIN {delta} d USING (policy_id)
    UNION ALL
    SELECT policy_id, premium, signed_at, agent_id, product_code, policy_status, {now}, NULL
    FROM {delta} ANTI JOIN {fact} USING (policy_id)
    """
