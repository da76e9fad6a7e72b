-- Monthly first-order cohorts and the share active in each later month.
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
, active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS month
    FROM cur_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
), cohorts AS (SELECT customer_id, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
