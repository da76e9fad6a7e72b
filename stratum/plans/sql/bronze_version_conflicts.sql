-- Keys with different rows for one updated_timestamp, per feed.
SELECT 'customers' AS table_name, customer_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT customer_id, first_name, last_name, email, phone, city, province, country, created_timestamp, updated_timestamp, is_active FROM bronze_customers WHERE customer_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY customer_id, updated_timestamp HAVING COUNT(*) > 1
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT store_id, store_name, city, province, country, created_timestamp, updated_timestamp, is_active FROM bronze_stores WHERE store_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY store_id, updated_timestamp HAVING COUNT(*) > 1
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT employee_id, store_id, first_name, last_name, email, job_title, salary, created_timestamp, updated_timestamp, is_active FROM bronze_employees WHERE employee_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY employee_id, updated_timestamp HAVING COUNT(*) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT product_id, product_name, category, brand, price, created_timestamp, updated_timestamp, is_active FROM bronze_products WHERE product_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY product_id, updated_timestamp HAVING COUNT(*) > 1
UNION ALL
SELECT 'orders' AS table_name, order_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT order_id, customer_id, store_id, order_timestamp, payment_method, order_status, total_amount, created_timestamp, updated_timestamp, is_active FROM bronze_orders WHERE order_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY order_id, updated_timestamp HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key, updated_timestamp, COUNT(*) AS variants FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, line_amount, created_timestamp, updated_timestamp, is_active FROM bronze_order_items WHERE order_item_id IS NOT NULL AND updated_timestamp IS NOT NULL) GROUP BY order_item_id, updated_timestamp HAVING COUNT(*) > 1
