-- Each current order with the customer version valid when it was placed.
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
, dim AS (
    SELECT customer_id, city, province, is_active, updated_timestamp AS valid_from,
           COALESCE(lead(updated_timestamp) OVER (PARTITION BY customer_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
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
)
SELECT o.order_id, o.customer_id, o.order_timestamp, d.city AS customer_city, d.province AS customer_province,
       d.is_active AS customer_is_active, d.valid_from
FROM cur_orders o LEFT JOIN dim d
  ON o.customer_id = d.customer_id AND d.valid_from <= o.order_timestamp AND o.order_timestamp < d.valid_to
