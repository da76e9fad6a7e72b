-- Keys by number of distinct change timestamps, per feed.
SELECT 'customers' AS table_name, versions, COUNT(*) AS keys FROM (SELECT customer_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_customers WHERE customer_id IS NOT NULL GROUP BY customer_id) GROUP BY versions
UNION ALL
SELECT 'stores' AS table_name, versions, COUNT(*) AS keys FROM (SELECT store_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_stores WHERE store_id IS NOT NULL GROUP BY store_id) GROUP BY versions
UNION ALL
SELECT 'employees' AS table_name, versions, COUNT(*) AS keys FROM (SELECT employee_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_employees WHERE employee_id IS NOT NULL GROUP BY employee_id) GROUP BY versions
UNION ALL
SELECT 'products' AS table_name, versions, COUNT(*) AS keys FROM (SELECT product_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_products WHERE product_id IS NOT NULL GROUP BY product_id) GROUP BY versions
UNION ALL
SELECT 'orders' AS table_name, versions, COUNT(*) AS keys FROM (SELECT order_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_orders WHERE order_id IS NOT NULL GROUP BY order_id) GROUP BY versions
UNION ALL
SELECT 'order_items' AS table_name, versions, COUNT(*) AS keys FROM (SELECT order_item_id, COUNT(DISTINCT updated_timestamp) AS versions FROM bronze_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id) GROUP BY versions
