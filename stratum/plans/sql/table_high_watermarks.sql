-- Largest updated_timestamp per feed, floored at 1900-01-01.
SELECT 'customers' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_customers
UNION ALL
SELECT 'stores' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_stores
UNION ALL
SELECT 'employees' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_employees
UNION ALL
SELECT 'products' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_products
UNION ALL
SELECT 'orders' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_orders
UNION ALL
SELECT 'order_items' AS table_name, COALESCE(MAX(updated_timestamp), TIMESTAMP '1900-01-01 00:00:00') AS high_watermark FROM bronze_order_items
