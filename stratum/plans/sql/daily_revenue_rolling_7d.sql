-- Daily revenue over every day in range and its trailing seven-day total.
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
line_fact AS (
    SELECT o.order_id, l.order_item_id, p.product_id, o.store_id, c.customer_id,
           o.order_timestamp, o.total_amount, l.quantity, l.unit_price, l.line_amount
    FROM cur_orders o
    LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
    LEFT JOIN cur_order_items l ON o.order_id = l.order_id
    LEFT JOIN cur_products p ON l.product_id = p.product_id
)
, daily AS (
    SELECT CAST(order_timestamp AS DATE) AS day, CAST(COALESCE(SUM(line_amount), 0) AS DECIMAL(38,2)) AS revenue
    FROM line_fact WHERE order_timestamp IS NOT NULL GROUP BY 1
), spine AS (
    SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
)
SELECT s.day, COALESCE(d.revenue, CAST(0 AS DECIMAL(38,2))) AS revenue,
       CAST((SELECT COALESCE(SUM(x.revenue), 0) FROM daily x WHERE x.day BETWEEN s.day - 6 AND s.day) AS DECIMAL(38,2)) AS revenue_7d
FROM spine s LEFT JOIN daily d ON s.day = d.day
