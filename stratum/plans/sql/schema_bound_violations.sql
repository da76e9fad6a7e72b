-- Every bronze text value longer than its declared bound.
SELECT 'customers' AS table_name, customer_id AS key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM bronze_customers WHERE length(first_name) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM bronze_customers WHERE length(last_name) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM bronze_customers WHERE length(email) > 255
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'phone' AS column_name, CAST(length(phone) AS INTEGER) AS length FROM bronze_customers WHERE length(phone) > 50
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'city' AS column_name, CAST(length(city) AS INTEGER) AS length FROM bronze_customers WHERE length(city) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'province' AS column_name, CAST(length(province) AS INTEGER) AS length FROM bronze_customers WHERE length(province) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'country' AS column_name, CAST(length(country) AS INTEGER) AS length FROM bronze_customers WHERE length(country) > 100
UNION ALL
SELECT 'customers' AS table_name, customer_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_customers WHERE length(is_active) > 1
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, 'store_name' AS column_name, CAST(length(store_name) AS INTEGER) AS length FROM bronze_stores WHERE length(store_name) > 255
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, 'city' AS column_name, CAST(length(city) AS INTEGER) AS length FROM bronze_stores WHERE length(city) > 100
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, 'province' AS column_name, CAST(length(province) AS INTEGER) AS length FROM bronze_stores WHERE length(province) > 100
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, 'country' AS column_name, CAST(length(country) AS INTEGER) AS length FROM bronze_stores WHERE length(country) > 100
UNION ALL
SELECT 'stores' AS table_name, store_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_stores WHERE length(is_active) > 1
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS length FROM bronze_employees WHERE length(first_name) > 100
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, 'last_name' AS column_name, CAST(length(last_name) AS INTEGER) AS length FROM bronze_employees WHERE length(last_name) > 100
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, 'email' AS column_name, CAST(length(email) AS INTEGER) AS length FROM bronze_employees WHERE length(email) > 255
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, 'job_title' AS column_name, CAST(length(job_title) AS INTEGER) AS length FROM bronze_employees WHERE length(job_title) > 100
UNION ALL
SELECT 'employees' AS table_name, employee_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_employees WHERE length(is_active) > 1
UNION ALL
SELECT 'products' AS table_name, product_id AS key, 'product_name' AS column_name, CAST(length(product_name) AS INTEGER) AS length FROM bronze_products WHERE length(product_name) > 255
UNION ALL
SELECT 'products' AS table_name, product_id AS key, 'category' AS column_name, CAST(length(category) AS INTEGER) AS length FROM bronze_products WHERE length(category) > 100
UNION ALL
SELECT 'products' AS table_name, product_id AS key, 'brand' AS column_name, CAST(length(brand) AS INTEGER) AS length FROM bronze_products WHERE length(brand) > 100
UNION ALL
SELECT 'products' AS table_name, product_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_products WHERE length(is_active) > 1
UNION ALL
SELECT 'orders' AS table_name, order_id AS key, 'payment_method' AS column_name, CAST(length(payment_method) AS INTEGER) AS length FROM bronze_orders WHERE length(payment_method) > 50
UNION ALL
SELECT 'orders' AS table_name, order_id AS key, 'order_status' AS column_name, CAST(length(order_status) AS INTEGER) AS length FROM bronze_orders WHERE length(order_status) > 50
UNION ALL
SELECT 'orders' AS table_name, order_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_orders WHERE length(is_active) > 1
UNION ALL
SELECT 'order_items' AS table_name, order_item_id AS key, 'is_active' AS column_name, CAST(length(is_active) AS INTEGER) AS length FROM bronze_order_items WHERE length(is_active) > 1
