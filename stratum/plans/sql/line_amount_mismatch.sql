-- Current lines whose amount differs from quantity times unit price.
WITH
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
SELECT order_item_id, quantity, unit_price, line_amount, CAST(quantity * unit_price AS DECIMAL(38,2)) AS expected
FROM cur_order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_amount IS NOT NULL
  AND line_amount <> CAST(quantity * unit_price AS DECIMAL(38,2))
