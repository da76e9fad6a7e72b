-- Exact duplicates and replays (same change landed again) per feed.
SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM bronze_customers) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_customers)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_customers GROUP BY customer_id, first_name, last_name, email, phone, city, province, country, created_timestamp, updated_timestamp, is_active)) AS replays
UNION ALL
SELECT 'stores' AS table_name, (SELECT COUNT(*) FROM bronze_stores) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_stores)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_stores GROUP BY store_id, store_name, city, province, country, created_timestamp, updated_timestamp, is_active)) AS replays
UNION ALL
SELECT 'employees' AS table_name, (SELECT COUNT(*) FROM bronze_employees) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_employees)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_employees GROUP BY employee_id, store_id, first_name, last_name, email, job_title, salary, created_timestamp, updated_timestamp, is_active)) AS replays
UNION ALL
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM bronze_products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_products)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_products GROUP BY product_id, product_name, category, brand, price, created_timestamp, updated_timestamp, is_active)) AS replays
UNION ALL
SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM bronze_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_orders)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_orders GROUP BY order_id, customer_id, store_id, order_timestamp, payment_method, order_status, total_amount, created_timestamp, updated_timestamp, is_active)) AS replays
UNION ALL
SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM bronze_order_items) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bronze_order_items)) AS exact_duplicates, (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(DISTINCT landed_at) AS n FROM bronze_order_items GROUP BY order_item_id, order_id, product_id, quantity, unit_price, line_amount, created_timestamp, updated_timestamp, is_active)) AS replays
