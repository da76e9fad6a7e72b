-- Customers versions recorded by daily snapshots of the current rows, with validity intervals.
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM bronze_customers),
rows AS (SELECT * FROM bronze_customers WHERE customer_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily AS (
    SELECT d.day, r.* FROM days d JOIN rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.customer_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.first_name DESC NULLS LAST, r.last_name DESC NULLS LAST, r.email DESC NULLS LAST, r.phone DESC NULLS LAST, r.city DESC NULLS LAST, r.province DESC NULLS LAST, r.country DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, MAX(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_version
    FROM daily
),
versions AS (
    SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS stamp FROM marked
    WHERE last_version IS NULL OR updated_timestamp > last_version
)
SELECT customer_id, first_name AS customer_first_name, last_name AS customer_last_name, email AS customer_email, phone AS customer_phone, city AS customer_city, province AS customer_province, country AS customer_country, created_timestamp AS customer_created_timestamp, updated_timestamp AS customer_updated_timestamp, is_active AS customer_is_active, stamp AS customer_processed_at, stamp AS customers_gold_processed_at, updated_timestamp AS valid_from,
       COALESCE(lead(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM versions
