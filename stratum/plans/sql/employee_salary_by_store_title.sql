-- Current staff per store and job title with salary range.
WITH
cur_employees AS (
    SELECT * FROM bronze_employees
    WHERE employee_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 store_id DESC NULLS LAST,
                 first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST,
                 email DESC NULLS LAST,
                 job_title DESC NULLS LAST,
                 salary DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
)
SELECT store_id, job_title, COUNT(*) AS employees, MIN(salary) AS min_salary, MAX(salary) AS max_salary,
       CAST(AVG(salary) AS DOUBLE) AS avg_salary
FROM cur_employees WHERE store_id IS NOT NULL AND job_title IS NOT NULL GROUP BY store_id, job_title
