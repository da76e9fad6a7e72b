-- Latest version of each order: latest updated_timestamp, then landed_at.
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
)
SELECT * FROM cur_orders
