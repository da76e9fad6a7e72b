-- Product price versions with the previous price and change in percent.
WITH kept AS (
    SELECT * FROM bronze_products WHERE product_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_timestamp ORDER BY landed_at DESC,
        product_name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST, price DESC NULLS LAST,
        created_timestamp DESC NULLS LAST, is_active DESC NULLS LAST) = 1
)
SELECT product_id, updated_timestamp, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY updated_timestamp) AS previous_price,
       CASE WHEN lag(price) OVER (PARTITION BY product_id ORDER BY updated_timestamp) = 0 THEN NULL
            ELSE 100.0 * CAST(price - lag(price) OVER (PARTITION BY product_id ORDER BY updated_timestamp) AS DOUBLE)
                 / CAST(lag(price) OVER (PARTITION BY product_id ORDER BY updated_timestamp) AS DOUBLE) END AS change_pct
FROM kept
