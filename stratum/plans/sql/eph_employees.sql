-- Distinct employee columns of the wide table with the order's store.
WITH
cur_orders AS (
    SELECT * FROM bronze_orders
    WHERE order_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 customer_id DESC NULLS LAST,
                 store_id DESC NULLS LAST,
                 order_timestamp DESC NULLS LAST,
                 payment_method DESC NULLS LAST,
                 order_status DESC NULLS LAST,
                 total_amount DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST,
                 email DESC NULLS LAST,
                 phone DESC NULLS LAST,
                 city DESC NULLS LAST,
                 province DESC NULLS LAST,
                 country DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_order_items AS (
    SELECT * FROM bronze_order_items
    WHERE order_item_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 order_id DESC NULLS LAST,
                 product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST,
                 line_amount DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_products AS (
    SELECT * FROM bronze_products
    WHERE product_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 product_name DESC NULLS LAST,
                 category DESC NULLS LAST,
                 brand DESC NULLS LAST,
                 price DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_employees AS (
    SELECT * FROM bronze_employees
    WHERE employee_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 store_id DESC NULLS LAST,
                 first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST,
                 email DESC NULLS LAST,
                 job_title DESC NULLS LAST,
                 salary DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_stores AS (
    SELECT * FROM bronze_stores
    WHERE store_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 store_name DESC NULLS LAST,
                 city DESC NULLS LAST,
                 province DESC NULLS LAST,
                 country DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
)
, obt AS (
SELECT o.order_id, o.store_id, o.order_timestamp, o.payment_method, o.order_status, o.total_amount,
       o.created_timestamp AS order_created_timestamp, o.updated_timestamp AS order_updated_timestamp,
       o.is_active AS order_is_active, TIMESTAMP '2026-10-01 00:00:00' AS order_processed_at, TIMESTAMP '2026-10-01 00:00:00' AS obt_b_processed_at,
       c.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.email AS customer_email, c.phone AS customer_phone, c.city AS customer_city,
       c.province AS customer_province, c.country AS customer_country,
       c.created_timestamp AS customer_created_timestamp, c.updated_timestamp AS customer_updated_timestamp,
       c.is_active AS customer_is_active, CASE WHEN c.customer_id IS NOT NULL THEN TIMESTAMP '2026-10-01 00:00:00' END AS customer_processed_at,
       l.order_item_id, l.quantity, l.unit_price, l.line_amount,
       l.created_timestamp AS order_item_created_timestamp, l.updated_timestamp AS order_item_updated_timestamp,
       l.is_active AS order_item_is_active, CASE WHEN l.order_item_id IS NOT NULL THEN TIMESTAMP '2026-10-01 00:00:00' END AS order_item_processed_at,
       p.product_id, p.product_name, p.category, p.brand, p.price,
       p.created_timestamp AS product_created_timestamp, p.updated_timestamp AS product_updated_timestamp,
       p.is_active AS product_is_active, CASE WHEN p.product_id IS NOT NULL THEN TIMESTAMP '2026-10-01 00:00:00' END AS product_processed_at,
       e.employee_id, e.first_name AS employee_first_name, e.last_name AS employee_last_name,
       e.email AS employee_email, e.job_title, e.salary,
       e.created_timestamp AS employee_created_timestamp, e.updated_timestamp AS employee_updated_timestamp,
       e.is_active AS employee_is_active, CASE WHEN e.employee_id IS NOT NULL THEN TIMESTAMP '2026-10-01 00:00:00' END AS employee_processed_at,
       s.store_name, s.city AS store_city, s.province AS store_province, s.country AS store_country,
       s.created_timestamp AS store_created_timestamp, s.updated_timestamp AS store_updated_timestamp,
       s.is_active AS store_is_active, CASE WHEN s.store_id IS NOT NULL THEN TIMESTAMP '2026-10-01 00:00:00' END AS store_processed_at
FROM cur_orders o
LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
LEFT JOIN cur_order_items l ON o.order_id = l.order_id
LEFT JOIN cur_products p ON l.product_id = p.product_id
LEFT JOIN cur_employees e ON o.store_id = e.store_id
LEFT JOIN cur_stores s ON o.store_id = s.store_id
)
SELECT DISTINCT employee_id, employee_first_name, employee_last_name, employee_email, job_title, salary, store_id,
       employee_created_timestamp, employee_updated_timestamp, employee_is_active, employee_processed_at,
       TIMESTAMP '2026-10-01 00:00:00' AS employees_gold_processed_at
FROM obt
