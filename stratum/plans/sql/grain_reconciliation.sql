-- Rows and sums of the line-grain fact against the staff-inflated fact.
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
line_fact AS (
    SELECT o.order_id, l.order_item_id, p.product_id, o.store_id, c.customer_id,
           o.order_timestamp, o.total_amount, l.quantity, l.unit_price, l.line_amount
    FROM cur_orders o
    LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
    LEFT JOIN cur_order_items l ON o.order_id = l.order_id
    LEFT JOIN cur_products p ON l.product_id = p.product_id
)
, obt AS (
    SELECT f.* FROM line_fact f LEFT JOIN cur_employees e ON f.store_id = e.store_id
), s AS (
    SELECT CAST(COUNT(*) AS DECIMAL(38,2)) AS r, CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(38,2)) AS q,
           CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38,2)) AS l, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS t
    FROM line_fact
), t AS (
    SELECT CAST(COUNT(*) AS DECIMAL(38,2)) AS r, CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(38,2)) AS q,
           CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38,2)) AS l, CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,2)) AS t
    FROM obt
)
SELECT 'rows' AS measure, s.r AS source_value, t.r AS fact_value, CASE WHEN s.r = 0 THEN NULL ELSE CAST(t.r AS DOUBLE) / CAST(s.r AS DOUBLE) END AS ratio FROM s, t
UNION ALL SELECT 'quantity', s.q, t.q, CASE WHEN s.q = 0 THEN NULL ELSE CAST(t.q AS DOUBLE) / CAST(s.q AS DOUBLE) END FROM s, t
UNION ALL SELECT 'line_amount', s.l, t.l, CASE WHEN s.l = 0 THEN NULL ELSE CAST(t.l AS DOUBLE) / CAST(s.l AS DOUBLE) END FROM s, t
UNION ALL SELECT 'total_amount', s.t, t.t, CASE WHEN s.t = 0 THEN NULL ELSE CAST(t.t AS DOUBLE) / CAST(s.t AS DOUBLE) END FROM s, t
