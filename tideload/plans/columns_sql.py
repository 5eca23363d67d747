"""DuckDB reference queries for the exact column plans."""

from tideload.insurance import CLAIMS, POLICY_VERSIONS

_COLUMN_KEY = "owner_name, table_name, column_name"
_COLUMN_ENTRIES = "SELECT * FROM dictionary_entries WHERE entry_kind = 'COLUMN'"

PRIMARY_KEY_COLUMNS = """
SELECT owner_name, c.table_name, m.column_name, min(m.column_position) AS pk
FROM dictionary_entries c JOIN dictionary_entries m USING (owner_name, object_name)
WHERE c.entry_kind = 'CONSTRAINT' AND c.constraint_type = 'P'
  AND m.entry_kind = 'CONSTRAINT_COLUMN' AND m.column_name IS NOT NULL
GROUP BY ALL
"""

INDEX_POSITIONS = f"""
SELECT {_COLUMN_KEY}, string_agg(column_position::VARCHAR, ', '
                             ORDER BY object_name NULLS LAST, column_position) AS index_pos
FROM dictionary_entries WHERE entry_kind = 'INDEX_COLUMN' GROUP BY ALL
"""

COLUMN_REPORT = f"""
SELECT {_COLUMN_KEY}, data_type, column_position AS id, pk, index_pos, is_nullable, num_distinct,
       num_nulls, density, histogram, virtual_column
FROM ({_COLUMN_ENTRIES})
LEFT JOIN ({PRIMARY_KEY_COLUMNS}) USING ({_COLUMN_KEY})
LEFT JOIN ({INDEX_POSITIONS}) USING ({_COLUMN_KEY})
"""

STAGING_ROUTES = f"""
WITH keys AS (
    SELECT owner_name, table_name, count(*)::INT AS size,
           if(count(*) = 1, min(column_name), NULL) AS key_column
    FROM ({PRIMARY_KEY_COLUMNS}) GROUP BY ALL)
SELECT owner_name, table_name, coalesce(size, 0) AS key_columns, key_column,
       CASE WHEN size IS NULL THEN 'NO_KEY' WHEN size > 1 THEN 'COMPOSITE_KEY'
            WHEN count(*) FILTER (column_name = 'CHANGED_AT') = 0 THEN 'NO_CHANGE_TIME'
            ELSE CASE min(data_type) FILTER (column_name = key_column)
                 WHEN 'NUMBER' THEN 'NUMBER' WHEN 'VARCHAR2' THEN 'TEXT' WHEN 'DATE' THEN 'DATE'
                 ELSE 'UNSUPPORTED' END END AS route
FROM ({_COLUMN_ENTRIES}) LEFT JOIN keys USING (owner_name, table_name)
GROUP BY owner_name, table_name, size, key_column
"""

_COLUMN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS id,
           '{data_type}' AS data_type, count(*) AS num_rows,
           count(*) FILTER ({name} IS NULL) AS num_nulls, count(DISTINCT {name}) AS num_distinct
    FROM {table.name}"""
    for table in (POLICY_VERSIONS, CLAIMS)
    for position, (name, data_type) in enumerate(table.columns.items(), start=1)
)

PROFILE_COLUMNS = f"""
SELECT *, 1 / nullif(num_distinct, 0) AS density,
       CASE WHEN num_distinct = 0 THEN 'NONE' WHEN num_distinct <= 254 THEN 'FREQUENCY'
            ELSE 'HEIGHT BALANCED' END AS histogram
FROM ({_COLUMN_COUNTS})
"""

COLUMN_HISTOGRAMS = " UNION ALL ".join(
    f"""(
    WITH ranked AS (
        SELECT {name}::VARCHAR AS endpoint, row_number() OVER ascending AS place,
               dense_rank() OVER ascending AS value_no, count(*) OVER ascending AS rows_up_to,
               (SELECT count(DISTINCT {name}) <= 254 FROM policy_versions) AS few
        FROM policy_versions WHERE {name} IS NOT NULL WINDOW ascending AS (ORDER BY {name})),
    buckets AS (
        SELECT bucket_no, (bucket_no * (SELECT count(*) FROM ranked) + 253) // 254 AS place
        FROM range(1, 255) numbers(bucket_no))
    SELECT DISTINCT '{name}' AS column_name, value_no::INT AS bucket_no, 'FREQUENCY' AS histogram,
           endpoint, rows_up_to
    FROM ranked WHERE few
    UNION ALL
    SELECT '{name}', bucket_no::INT, 'HEIGHT BALANCED', endpoint, rows_up_to
    FROM ranked JOIN buckets USING (place) WHERE NOT few)"""
    for name in ("premium", "agent_id", "product_code", "policy_status")
)
