-- Newest landing per feed against 24 h (warn) and 48 h (error) at 2026-10-01.
SELECT table_name, last_landed_at, age_hours, CASE WHEN last_landed_at IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status FROM (
SELECT 'customers' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_customers
UNION ALL
SELECT 'stores' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_stores
UNION ALL
SELECT 'employees' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_employees
UNION ALL
SELECT 'products' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_products
UNION ALL
SELECT 'orders' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_orders
UNION ALL
SELECT 'order_items' AS table_name, MAX(landed_at) AS last_landed_at, epoch_us(TIMESTAMP '2026-10-01 00:00:00' - MAX(landed_at)) / 3600000000.0 AS age_hours FROM bronze_order_items
)
