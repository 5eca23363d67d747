"""DuckDB reference queries for the append plans."""

APPEND_LOAD_ALL = """
SELECT 20250916020000123456::DECIMAL(20,0) AS run_id, * FROM (
    SELECT 1 AS seq, 'N/A' AS target_table, 'INFO' AS status, NULL::BIGINT AS rows_affected,
           'Load started.' AS message
    UNION ALL SELECT 2, 'TARGET_CUSTOMERS', 'SUCCESS', count(*), NULL FROM policyholders
    UNION ALL SELECT 3, 'TARGET_PRODUCTS', 'SUCCESS', count(*), NULL FROM part
    UNION ALL SELECT 4, 'TARGET_ORDERS', 'SUCCESS', count(*), NULL FROM orders
    UNION ALL SELECT 5, 'N/A', 'INFO', NULL, 'Load finished.')
"""

APPEND_LOAD_SELECTED = """
SELECT call_no, seq, target_table, status,
       if(status = 'SUCCESS', (SELECT count(*) FROM part), NULL) AS rows_affected,
       (SELECT count(*) FROM part) AS stored_rows
FROM (VALUES (1, 1, 'N/A', 'INFO'), (1, 2, 'TARGET_PRODUCTS', 'SUCCESS'), (1, 3, 'N/A', 'INFO'),
             (2, 1, 'N/A', 'INFO'), (2, 2, 'target_tariffs', 'FAILURE'), (2, 3, 'N/A', 'INFO'),
             (3, 1, 'N/A', 'INFO'), (3, 2, 'N/A', 'FAILURE')
     ) entries(call_no, seq, target_table, status)
"""

APPEND_LOAD_FAILED_TARGET = """
SELECT target_table, if(keyed = size, 'SUCCESS', 'FAILURE') AS status,
       if(keyed = size, size, NULL) AS rows_affected, if(keyed = size, size, 0) AS stored_rows,
       if(keyed = size, NULL, 'LoadError: RULE_BROKEN: key_not_null rejects None') AS message
FROM (
    SELECT 'TARGET_CUSTOMERS', count(*), count(holder_id) FROM policyholders
    UNION ALL SELECT 'TARGET_PRODUCTS', count(*), count(p_partkey) FROM part
    UNION ALL SELECT 'TARGET_ORDERS', count(*), count(o_orderkey) FROM orders
) targets(target_table, size, keyed)
"""

APPEND_CUSTOMERS = """
SELECT holder_id AS customer_id,
       coalesce(first_name, '') || ' ' || coalesce(surname, '') AS full_name
FROM policyholders
"""

_PRODUCTS = "SELECT p_partkey::VARCHAR AS product_sku, p_name AS product_name FROM part"

APPEND_PRODUCTS_RERUN = f"{_PRODUCTS} UNION ALL {_PRODUCTS}"

APPEND_ORDERS = """
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderdate AS order_date FROM orders
"""
