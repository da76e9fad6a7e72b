-- Per product: lines of current orders and the share returned or cancelled.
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
, s AS (
    SELECT l.product_id, lower(regexp_replace(o.order_status, '^\s+|\s+$', '', 'g')) AS status
    FROM cur_order_items l JOIN cur_orders o ON l.order_id = o.order_id
    WHERE l.product_id IS NOT NULL
)
SELECT product_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE status = 'returned') AS returned_lines,
       COUNT(*) FILTER (WHERE status = 'cancelled') AS cancelled_lines,
       (COUNT(*) FILTER (WHERE status = 'returned') + COUNT(*) FILTER (WHERE status = 'cancelled')) / COUNT(*) AS return_rate
FROM s GROUP BY product_id
