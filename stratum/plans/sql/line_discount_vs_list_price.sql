-- Each current line of a current order against the list price valid when ordered.
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM bronze_products),
rows AS (SELECT * FROM bronze_products WHERE product_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily AS (
    SELECT d.day, r.* FROM days d JOIN rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.product_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.product_name DESC NULLS LAST, r.category DESC NULLS LAST, r.brand DESC NULLS LAST, r.price DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, MAX(updated_timestamp) OVER (PARTITION BY product_id ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_version
    FROM daily
),
versions AS (
    SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS stamp FROM marked
    WHERE last_version IS NULL OR updated_timestamp > last_version
)
, dim AS (
    SELECT product_id, price, updated_timestamp AS valid_from,
           COALESCE(lead(updated_timestamp) OVER (PARTITION BY product_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
    FROM versions
), cur_orders AS (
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
), cur_order_items AS (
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
SELECT l.order_item_id, l.product_id, l.unit_price, d.price AS list_price,
       CASE WHEN d.price IS NULL OR d.price = 0 OR l.unit_price IS NULL THEN NULL
            ELSE 100.0 * (1.0 - CAST(l.unit_price AS DOUBLE) / CAST(d.price AS DOUBLE)) END AS discount_pct
FROM cur_order_items l JOIN cur_orders o ON l.order_id = o.order_id
LEFT JOIN dim d ON l.product_id = d.product_id AND d.valid_from <= o.order_timestamp AND o.order_timestamp < d.valid_to
