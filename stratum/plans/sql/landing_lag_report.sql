-- Hours from change to landing per feed: counts and exact percentiles.
SELECT 'customers' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_customers WHERE updated_timestamp IS NOT NULL)
UNION ALL
SELECT 'stores' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_stores WHERE updated_timestamp IS NOT NULL)
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_employees WHERE updated_timestamp IS NOT NULL)
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_products WHERE updated_timestamp IS NOT NULL)
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_orders WHERE updated_timestamp IS NOT NULL)
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 24) AS late_rows, quantile_cont(lag, 0.5) AS median_lag_hours, quantile_cont(lag, 0.99) AS p99_lag_hours, MAX(lag) AS max_lag_hours FROM (SELECT epoch_us(landed_at - updated_timestamp) / 3600000000.0 AS lag FROM bronze_order_items WHERE updated_timestamp IS NOT NULL)
