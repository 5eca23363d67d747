"""Expected results of the data quality plans, in DuckDB SQL."""

from tideload.plans.shared_sql import KNOWN_STATUSES

CONSTRAINT_VIOLATIONS = f"""
SELECT version_id, 'key_not_null' AS rule_name, NULL::VARCHAR AS bad_value
FROM policy_versions WHERE policy_id IS NULL
UNION ALL SELECT version_id, 'time_not_null', NULL FROM policy_versions WHERE changed_at IS NULL
UNION ALL SELECT version_id, 'product_length', product_code
FROM policy_versions WHERE length(product_code) > 30
UNION ALL SELECT version_id, 'status_list', policy_status
FROM policy_versions WHERE policy_status NOT IN {KNOWN_STATUSES}
UNION ALL SELECT version_id, 'premium_range', premium::VARCHAR
FROM policy_versions WHERE premium < 0
"""

_DECLARED_LENGTHS = """(VALUES
    ('load_control', 'process_name', 30), ('load_control', 'process_status', 20),
    ('load_control', 'updated_by', 50),
    ('reload_requests', 'batch_name', 50), ('reload_requests', 'table_source', 50),
    ('reload_requests', 'status', 20), ('reload_requests', 'requested_by', 50),
    ('audit_log', 'process_name', 30), ('audit_log', 'step_name', 200),
    ('audit_log', 'status', 20), ('audit_log', 'error_message', 4000),
    ('staged_keys', 'table_source', 50), ('staged_keys', 'text_id', 255)
) AS declared(table_name, column_name, declared_length)"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, *
    FROM (SELECT concat_ws(' ', {key}) AS row_key, COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))"""
    for table, key in (
        ("load_control", "process_name"),
        ("reload_requests", "table_source, record_id"),
        ("audit_log", "log_id"),
        ("staged_keys", "table_source"),
    )
)

DECLARED_LENGTH_CHECK = f"""
SELECT table_name, column_name, declared_length, count(cell) AS values_checked,
       max(length(cell))::INT AS longest,
       count(*) FILTER (length(cell) > declared_length) AS too_long
FROM {_DECLARED_LENGTHS} LEFT JOIN ({_UNPIVOTED_VALUES}) USING (table_name, column_name) GROUP BY ALL
"""

BOOKKEEPING_VIOLATIONS = f"""
SELECT 'load_control' AS table_name, process_name AS row_key, 'status_list' AS rule_name,
       process_status AS bad_value
FROM load_control WHERE process_status NOT IN ('COMPLETED', 'IN_PROGRESS', 'FAILED')
UNION ALL SELECT 'load_control', process_name, 'chunk_range', chunk_days::VARCHAR
FROM load_control WHERE chunk_days < -1
UNION ALL SELECT 'load_control', process_name, 'open_run_moves_mark',
                 strftime(target_run, '%Y-%m-%d %H:%M:%S.%f')
FROM load_control
WHERE process_status = 'IN_PROGRESS' AND (target_run IS NULL OR target_run <= last_success_run)
UNION ALL SELECT 'reload_requests', table_source || ' ' || record_id, 'status_list', status
FROM reload_requests WHERE status NOT IN ('PENDING', 'COMPLETED', 'ERROR')
UNION ALL SELECT 'audit_log', log_id::VARCHAR, 'status_list', status
FROM audit_log WHERE status NOT IN ('IN_PROGRESS', 'SUCCESS', 'COMPLETED', 'FAILED', 'WARNING')
UNION ALL SELECT table_name, row_key, column_name || '_length', cell
FROM ({_UNPIVOTED_VALUES}) JOIN {_DECLARED_LENGTHS} USING (table_name, column_name)
WHERE length(cell) > declared_length AND table_name <> 'staged_keys'
UNION ALL SELECT table_name, row_key, column_name || '_not_null', cell FROM ({_UNPIVOTED_VALUES})
WHERE cell IS NULL AND table_name <> 'staged_keys' AND column_name NOT IN (
    'target_run', 'rows_processed', 'error_message', 'extract_from', 'extract_to')
UNION ALL SELECT 'audit_log', log_id::VARCHAR, 'rows_range', rows_processed::VARCHAR
FROM audit_log WHERE rows_processed < 0
UNION ALL SELECT 'audit_log', log_id::VARCHAR, 'window_order',
                 strftime(extract_to, '%Y-%m-%d %H:%M:%S.%f')
FROM audit_log WHERE extract_to <= extract_from
"""

DUPLICATE_KEYS = """
SELECT * FROM (
    SELECT 'policyholders' AS table_name, holder_id::VARCHAR AS key_1, '' AS key_2,
           count(*) AS row_count, count(DISTINCT whole) AS distinct_rows
    FROM policyholders whole GROUP BY ALL
    UNION ALL
    SELECT 'policy_versions', policy_id::VARCHAR, strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f'),
           count(*), count(DISTINCT whole)
    FROM policy_versions whole GROUP BY ALL
    UNION ALL
    SELECT 'staged_keys', table_source, text_id, count(*), count(DISTINCT whole)
    FROM staged_keys whole WHERE staging_kind = 'SHARED' GROUP BY ALL)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL AND row_count > 1
"""

ORPHAN_KEYS = """
SELECT child_table, orphan_key, count(*) AS row_count FROM (
    SELECT 'claim_activities' AS child_table, claim_no AS orphan_key
    FROM claim_activities ANTI JOIN claims USING (claim_no)
    UNION ALL SELECT 'claims', policy_id::VARCHAR FROM claims ANTI JOIN policies USING (policy_id)
    UNION ALL SELECT 'policy_fact', policy_id::VARCHAR
    FROM policy_fact ANTI JOIN policies USING (policy_id)
    UNION ALL SELECT 'staged_keys', number_id::VARCHAR
    FROM staged_keys ANTI JOIN policies ON number_id = policy_id WHERE table_source = 'POLICIES')
WHERE orphan_key <> '' GROUP BY ALL
"""
