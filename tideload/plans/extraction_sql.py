"""DuckDB reference queries for the extraction plans."""

from tideload.plans.shared_sql import NOW, OVERLAP, changed_since_sql, watermark_sql

_COLD_START_WATERMARK = "TIMESTAMP '1900-01-01'"
_WATERMARK = f"coalesce({watermark_sql('KEY_EXTRACT')}, {_COLD_START_WATERMARK})"
_IS_CHANGED = changed_since_sql(_WATERMARK)

EXTRACT_COLD_START = f"""
SELECT 'POLICIES' AS table_source, policy_id::VARCHAR AS record_id, {NOW} AS extracted_at
FROM policies WHERE {changed_since_sql(f"coalesce({watermark_sql('FIRST_EXTRACT')}, {_COLD_START_WATERMARK})")}
"""

EXTRACT_SHARED_STAGING = f"""
SELECT table_source, record_id, {NOW} AS extracted_at FROM (
    SELECT 'POLICIES' AS table_source, policy_id::VARCHAR AS record_id, changed_at FROM policies
    UNION ALL SELECT 'CLAIMS', claim_no, changed_at FROM claims
    UNION ALL SELECT 'POLICYHOLDERS', strftime(enrolled_at, '%Y-%m-%d %H:%M:%S'), changed_at
    FROM policyholders)
WHERE record_id <> '' AND {_IS_CHANGED}
"""

EXTRACT_CUMULATIVE_STAGING = f"""
SELECT table_source, record_id, coalesce(seen.extracted_at, kept.extracted_at) AS extracted_at
FROM (SELECT *, text_id AS record_id FROM staged_keys WHERE staging_kind = 'SHARED') kept
FULL JOIN (SELECT DISTINCT * FROM ({EXTRACT_SHARED_STAGING})) seen USING (table_source, record_id)
"""


def _typed_staging_sql(key_type: str, key_column: str, changed_keys_sql: str) -> str:
    return f"""
    SELECT '{key_type}' AS key_type, table_source, {key_column},
           coalesce(stamp, extracted_at) AS extracted_at
    FROM (SELECT * FROM staged_keys WHERE staging_kind = 'TYPED' AND {key_column} IS NOT NULL)
    FULL JOIN (SELECT DISTINCT table_source, {key_column}, {NOW} AS stamp
               FROM ({changed_keys_sql}) keys(table_source, {key_column}, changed_at)
               WHERE {key_column}::VARCHAR <> '' AND {_IS_CHANGED}) USING (table_source, {key_column})
    """


_CLAIM_KEYS = "SELECT 'CLAIMS', claim_no, changed_at FROM claims"
_CHILD_KEYS = "SELECT 'CLAIMS', claim_no, changed_at FROM claim_activities"

EXTRACT_TYPED_STAGING = f"""
SELECT key_type, table_source, number_id, text_id, date_id, extracted_at FROM (
{_typed_staging_sql("NUMBER", "number_id", "SELECT 'POLICIES', policy_id, changed_at FROM policies")}
UNION ALL BY NAME
{_typed_staging_sql("TEXT", "text_id", _CLAIM_KEYS)}
UNION ALL BY NAME
{_typed_staging_sql("DATE", "date_id", "SELECT 'POLICYHOLDERS', enrolled_at, changed_at FROM policyholders")})
"""

STAGE_CHILD_CHANGES = f"""
SELECT table_source, text_id AS record_id, extracted_at
FROM ({_typed_staging_sql("TEXT", "text_id", f"{_CLAIM_KEYS} UNION ALL {_CHILD_KEYS}")})
WHERE table_source = 'CLAIMS'
"""

PARENTS_OF_CHANGED_CHILDREN = f"""
SELECT claim_no, count(*) AS changed_children, max(a.changed_at) AS last_child_change,
       coalesce(bool_or({changed_since_sql(_WATERMARK, column="c.changed_at")}), false) AS parent_changed
FROM claims c JOIN claim_activities a USING (claim_no)
WHERE claim_no <> '' AND {changed_since_sql(_WATERMARK, column="a.changed_at")}
GROUP BY claim_no
"""

BACKFILL_CHUNK_KEYS = f"""
WITH chunks AS (
    SELECT (row_number() OVER (ORDER BY mark) - 1)::INT AS chunk_no,
           mark - {OVERLAP} AS extract_from, least({NOW}, mark + INTERVAL 7 DAY) AS extract_to
    FROM range(TIMESTAMP '2021-11-01', {NOW}, INTERVAL 7 DAY) marks(mark))
SELECT chunks.*, policy_id, count(*) AS row_count
FROM chunks JOIN policy_versions ON changed_at >= extract_from AND changed_at < extract_to
WHERE policy_id IS NOT NULL GROUP BY ALL
"""

STAGING_CLEANUP = """
WITH calls AS (
    SELECT call_no, count(*) FILTER (process_status = 'IN_PROGRESS') AS active_runs
    FROM (VALUES (1, 'WEEKLY_CATCHUP'), (2, 'DELTA_MAIN')) named(call_no, process_name)
    LEFT JOIN load_control USING (process_name) GROUP BY ALL),
sizes AS (
    SELECT staging_kind, table_source, count(*) AS size, unnest([1, 2]) AS call_no,
           (SELECT min(call_no) FROM calls WHERE active_runs = 0) AS emptied_by
    FROM staged_keys GROUP BY staging_kind, table_source)
SELECT call_no, staging_kind, table_source, active_runs,
       if(active_runs > 0, 'RUN_ACTIVE', NULL) AS error,
       if(call_no > emptied_by, 0, size) AS rows_before,
       if(call_no >= emptied_by, 0, size) AS rows_after
FROM sizes JOIN calls USING (call_no)
"""


def _cascade_level_sql(
    table: str, key_column: str, parent_key: str, child_relation: str
) -> str:
    """Build SQL for the keys of ``table`` that changed or are referenced by ``child_relation``."""
    return f"""
    SELECT staged.*, source.{key_column} IS NOT NULL AS in_source, {parent_key} AS parent
    FROM (SELECT record_id, bool_or(own) AS own_change, max(changed_at) AS last_change,
                 count(*) FILTER (NOT own) AS staged_children
          FROM (SELECT {key_column} AS record_id, true AS own, changed_at FROM {table} WHERE {_IS_CHANGED}
                UNION ALL SELECT parent, false, last_change FROM {child_relation})
          WHERE record_id::VARCHAR <> '' GROUP BY record_id) staged
    LEFT JOIN {table} source ON source.{key_column} = record_id
    """


_CASCADE_COLUMNS = "record_id::VARCHAR AS record_id, own_change, in_source, staged_children, last_change"

EXTRACT_CASCADING_CHANGES = f"""
WITH activity_level AS (
    SELECT activity_id AS record_id, true AS own_change, true AS in_source,
           0::BIGINT AS staged_children, changed_at AS last_change, claim_no AS parent
    FROM claim_activities WHERE {_IS_CHANGED}),
claim_level AS ({_cascade_level_sql("claims", "claim_no", "policy_id", "activity_level")}),
policy_level AS ({_cascade_level_sql("policies", "policy_id", "NULL", "claim_level")})
SELECT 'CLAIM_ACTIVITIES' AS table_source, {_CASCADE_COLUMNS} FROM activity_level
UNION ALL SELECT 'CLAIMS', {_CASCADE_COLUMNS} FROM claim_level
UNION ALL SELECT 'POLICIES', {_CASCADE_COLUMNS} FROM policy_level
"""

EXTRACT_FROM_DAY_FOLDERS = f"""
WITH runs AS (
    SELECT 1 AS run_no, {_WATERMARK} AS mark, TIMESTAMP '2025-09-15' AS ceiling
    UNION ALL SELECT 2, TIMESTAMP '2025-09-15', {NOW}),
opened AS (
    SELECT run_no, count(DISTINCT changed_at::DATE)::INT AS days_read, count(*) AS rows_in_days
    FROM policy_versions JOIN runs
      ON changed_at::DATE >= (mark - {OVERLAP})::DATE AND changed_at::DATE < ceiling
    GROUP BY run_no)
SELECT run_no, policy_id, count(*) AS row_count, max(changed_at) AS last_changed_at, days_read,
       rows_in_days
FROM policy_versions JOIN runs ON {changed_since_sql("mark", "ceiling")} JOIN opened USING (run_no)
WHERE policy_id IS NOT NULL GROUP BY ALL
"""


def _is_staged_sql(key_column: str, source_name: str, staging_column: str) -> str:
    return f"""{key_column} IN (
    SELECT {staging_column} FROM staged_keys WHERE staging_kind = 'TYPED' AND table_source = '{source_name}')"""


KEYED_SOURCE_FETCH = f"""
SELECT 'POLICIES' AS table_source, policy_id AS number_id, NULL::VARCHAR AS text_id,
       NULL::TIMESTAMP AS date_id, policy_status AS detail, premium AS amount, changed_at
FROM policies WHERE {_is_staged_sql("policy_id", "POLICIES", "number_id")}
UNION ALL
SELECT 'CLAIMS', NULL, claim_no, NULL, claim_status, reserve, changed_at
FROM claims WHERE claim_no <> '' AND {_is_staged_sql("claim_no", "CLAIMS", "text_id")}
UNION ALL
SELECT 'POLICYHOLDERS', NULL, NULL, enrolled_at, surname, NULL, changed_at
FROM policyholders WHERE {_is_staged_sql("enrolled_at", "POLICYHOLDERS", "date_id")}
"""
