-- Current customers with is_active read as a soft-delete flag.
WITH
cur_customers AS (
    SELECT * FROM bronze_customers
    WHERE customer_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 first_name DESC NULLS LAST,
                 last_name DESC NULLS LAST,
                 email DESC NULLS LAST,
                 phone DESC NULLS LAST,
                 city DESC NULLS LAST,
                 province DESC NULLS LAST,
                 country DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
)
SELECT customer_id, email, is_active,
       CASE WHEN is_active = 'N' THEN TRUE WHEN is_active = 'Y' THEN FALSE END AS is_deleted
FROM cur_customers
