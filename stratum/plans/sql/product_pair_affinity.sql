-- Product pairs in at least three baskets, with support counts and lift.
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
)
, baskets AS (
    SELECT DISTINCT l.order_id, l.product_id FROM cur_order_items l JOIN cur_orders o ON l.order_id = o.order_id
    WHERE l.product_id IS NOT NULL
), support AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY 1),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM baskets),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING COUNT(*) >= 3
)
SELECT p.product_a, p.product_b, p.orders, sa.n AS orders_a, sb.n AS orders_b,
       CAST(p.orders AS DOUBLE) * t.n / (sa.n * sb.n) AS lift
FROM pairs p JOIN support sa ON p.product_a = sa.product_id JOIN support sb ON p.product_b = sb.product_id, total t
