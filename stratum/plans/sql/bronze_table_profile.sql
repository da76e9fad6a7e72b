-- Rows, NULL keys, distinct keys and exact duplicate rows per feed.
SELECT 'customers' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows, COUNT(DISTINCT customer_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_customers)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_customers
UNION ALL
SELECT 'stores' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE store_id IS NULL) AS null_key_rows, COUNT(DISTINCT store_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_stores)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_stores
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE employee_id IS NULL) AS null_key_rows, COUNT(DISTINCT employee_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_employees)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_employees
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE product_id IS NULL) AS null_key_rows, COUNT(DISTINCT product_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_products)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_products
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE order_id IS NULL) AS null_key_rows, COUNT(DISTINCT order_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_orders)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_orders
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE order_item_id IS NULL) AS null_key_rows, COUNT(DISTINCT order_item_id) AS distinct_keys, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_order_items)) AS duplicate_rows, CASE WHEN COUNT(*) = 0 THEN 'error' ELSE 'pass' END AS status FROM bronze_order_items
