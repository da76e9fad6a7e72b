-- Number of current orders by number of current lines.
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
),
order_lines AS (
    SELECT o.order_id, o.customer_id, o.store_id, o.order_timestamp, o.order_status, o.total_amount,
           l.order_item_id, l.product_id, l.quantity, l.unit_price, l.line_amount
    FROM cur_orders o LEFT JOIN cur_order_items l ON o.order_id = l.order_id
)
SELECT lines, COUNT(*) AS orders FROM (
    SELECT order_id, COUNT(order_item_id) AS lines FROM order_lines GROUP BY order_id
) GROUP BY lines
