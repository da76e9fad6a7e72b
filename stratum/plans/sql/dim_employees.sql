-- Employees versions recorded by daily snapshots of the current rows, with validity intervals.
WITH days AS (SELECT DISTINCT CAST(landed_at AS DATE) AS day FROM bronze_employees),
rows AS (SELECT * FROM bronze_employees WHERE employee_id IS NOT NULL AND updated_timestamp IS NOT NULL),
daily AS (
    SELECT d.day, r.* FROM days d JOIN rows r ON CAST(r.landed_at AS DATE) <= d.day
    QUALIFY row_number() OVER (PARTITION BY d.day, r.employee_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.store_id DESC NULLS LAST, r.first_name DESC NULLS LAST, r.last_name DESC NULLS LAST, r.email DESC NULLS LAST, r.job_title DESC NULLS LAST, r.salary DESC NULLS LAST, r.created_timestamp DESC NULLS LAST, r.is_active DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, MAX(updated_timestamp) OVER (PARTITION BY employee_id ORDER BY day
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_version
    FROM daily
),
versions AS (
    SELECT *, CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS stamp FROM marked
    WHERE last_version IS NULL OR updated_timestamp > last_version
)
SELECT employee_id, first_name AS employee_first_name, last_name AS employee_last_name, email AS employee_email, job_title, salary, store_id, created_timestamp AS employee_created_timestamp, updated_timestamp AS employee_updated_timestamp, is_active AS employee_is_active, stamp AS employee_processed_at, stamp AS employees_gold_processed_at, updated_timestamp AS valid_from,
       COALESCE(lead(updated_timestamp) OVER (PARTITION BY employee_id ORDER BY day), TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM versions
