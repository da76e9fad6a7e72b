-- Orders with lines whose header total is NULL or differs from the sum of lines.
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
, totals AS (
    SELECT o.order_id, o.total_amount, CAST(COALESCE(SUM(l.line_amount), 0) AS DECIMAL(38,2)) AS lines_total
    FROM cur_orders o JOIN cur_order_items l ON o.order_id = l.order_id
    GROUP BY o.order_id, o.total_amount
)
SELECT order_id, total_amount, lines_total, CAST(total_amount - lines_total AS DECIMAL(38,2)) AS difference
FROM totals WHERE total_amount IS NULL OR total_amount <> lines_total
