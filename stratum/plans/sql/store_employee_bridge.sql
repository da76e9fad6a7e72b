-- Stores to current staff with weights summing to one per store.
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
SELECT store_id, employee_id, 1.0 / COUNT(*) OVER (PARTITION BY store_id) AS weight
FROM cur_employees WHERE store_id IS NOT NULL
