-- Hours from placement to first delivery per store: median and 90th percentile.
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
, delivered AS (
    SELECT order_id, MIN(updated_timestamp) AS delivered_at FROM bronze_orders
    WHERE order_id IS NOT NULL AND lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) = 'delivered'
    GROUP BY order_id
), leads AS (
    SELECT o.store_id, epoch_us(d.delivered_at - o.order_timestamp) / 3600000000.0 AS h
    FROM cur_orders o JOIN delivered d ON o.order_id = d.order_id
    WHERE d.delivered_at IS NOT NULL AND o.order_timestamp IS NOT NULL
)
SELECT store_id, COUNT(*) AS delivered_orders, quantile_cont(h, 0.5) AS median_hours, quantile_cont(h, 0.9) AS p90_hours
FROM leads GROUP BY store_id
