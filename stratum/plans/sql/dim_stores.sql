-- Stores versions recorded by daily snapshots of the current rows, with validity intervals.
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM bronze_stores),
rows AS (SELECT * FROM bronze_stores WHERE store_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily AS (
    SELECT d.day, r.* FROM days d JOIN rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.store_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.store_name DESC NULLS LAST, r.city DESC NULLS LAST, r.province DESC NULLS LAST, r.country DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, MAX(updated_timestamp) OVER (PARTITION BY store_id ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_version
    FROM daily
),
versions AS (
    SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS stamp FROM marked
    WHERE last_version IS NULL OR updated_timestamp > last_version
)
SELECT store_id, store_name, city AS store_city, province AS store_province, country AS store_country, created_timestamp AS store_created_timestamp, updated_timestamp AS store_updated_timestamp, is_active AS store_is_active, stamp AS store_processed_at, stamp AS stores_gold_processed_at, updated_timestamp AS valid_from,
       COALESCE(lead(updated_timestamp) OVER (PARTITION BY store_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM versions
