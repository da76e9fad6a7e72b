-- Products versions recorded by daily snapshots of the current rows, with validity intervals.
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
SELECT product_id, product_name, category, brand, price, created_timestamp AS product_created_timestamp, updated_timestamp AS product_updated_timestamp, is_active AS product_is_active, stamp AS products_gold_processed_at, updated_timestamp AS valid_from,
       COALESCE(lead(updated_timestamp) OVER (PARTITION BY product_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM versions
