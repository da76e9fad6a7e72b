-- Order versions from daily snapshots, one row per line current on the version day.
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM bronze_orders),
rows AS (SELECT * FROM bronze_orders WHERE order_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily AS (
    SELECT d.day, r.* FROM days d JOIN rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.order_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.customer_id DESC NULLS LAST, r.store_id DESC NULLS LAST, r.order_timestamp DESC NULLS LAST, r.payment_method DESC NULLS LAST, r.order_status DESC NULLS LAST, r.total_amount DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, MAX(updated_timestamp) OVER (PARTITION BY order_id ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_version
    FROM daily
),
versions AS (
    SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS stamp FROM marked
    WHERE last_version IS NULL OR updated_timestamp > last_version
)
, dated AS (
    SELECT *, COALESCE(lead(updated_timestamp) OVER (PARTITION BY order_id ORDER BY day),
                       TIMESTAMP '9999-12-31 00:00:00') AS valid_to
    FROM versions
),
vdays AS (SELECT DISTINCT day FROM versions),
line_rows AS (SELECT * FROM bronze_order_items WHERE order_item_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily_lines AS (
    SELECT d.day, r.order_item_id, r.order_id FROM vdays d JOIN line_rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.order_item_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.order_id DESC NULLS LAST, r.product_id DESC NULLS LAST, r.quantity DESC NULLS LAST, r.unit_price DESC NULLS LAST, r.line_amount DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
)
SELECT v.order_id, l.order_item_id, v.payment_method, v.order_status, v.order_timestamp,
       v.created_timestamp AS order_created_timestamp, v.updated_timestamp AS order_updated_timestamp,
       v.is_active AS order_is_active, v.stamp AS order_processed_at, v.stamp AS obt_b_processed_at,
       v.stamp AS order_gold_processed_at, v.updated_timestamp AS valid_from, v.valid_to
FROM dated v LEFT JOIN daily_lines l ON l.day = v.day AND l.order_id = v.order_id
