-- Moves of an employee from one store to another in the change feed.
WITH kept AS (
    SELECT * FROM bronze_employees WHERE employee_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, updated_timestamp ORDER BY landed_at DESC,
        store_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
        job_title DESC NULLS LAST, salary DESC NULLS LAST, created_timestamp DESC NULLS LAST, is_active DESC NULLS LAST) = 1
), moves AS (
    SELECT employee_id, updated_timestamp AS moved_at,
           lag(store_id) OVER (PARTITION BY employee_id ORDER BY updated_timestamp) AS from_store_id, store_id AS to_store_id
    FROM kept
)
SELECT * FROM moves WHERE from_store_id IS NOT NULL AND to_store_id IS NOT NULL AND from_store_id <> to_store_id
