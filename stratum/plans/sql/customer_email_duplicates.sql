-- Normalised emails held by two or more current customers.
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
SELECT email_norm, COUNT(*) AS customers, list_sort(list(customer_id)) AS customer_ids FROM (
    SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm
    FROM cur_customers WHERE email IS NOT NULL
) GROUP BY email_norm HAVING COUNT(*) >= 2
