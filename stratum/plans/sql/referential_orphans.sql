-- References between current rows: checked, orphans, NULL references.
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
),
cur_order_items AS (
    SELECT * FROM bronze_order_items
    WHERE order_item_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 order_id DESC NULLS LAST,
                 product_id DESC NULLS LAST,
                 quantity DESC NULLS LAST,
                 unit_price DESC NULLS LAST,
                 line_amount DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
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
),
cur_stores AS (
    SELECT * FROM bronze_stores
    WHERE store_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 store_name DESC NULLS LAST,
                 city DESC NULLS LAST,
                 province DESC NULLS LAST,
                 country DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
),
cur_products AS (
    SELECT * FROM bronze_products
    WHERE product_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_timestamp DESC, landed_at DESC,
                 product_name DESC NULLS LAST,
                 category DESC NULLS LAST,
                 brand DESC NULLS LAST,
                 price DESC NULLS LAST,
                 created_timestamp DESC NULLS LAST,
                 is_active DESC NULLS LAST) = 1
)
SELECT 'orders.customer_id' AS relationship, COUNT(o.customer_id) AS checked,
       COUNT(*) FILTER (WHERE o.customer_id IS NOT NULL AND c.customer_id IS NULL) AS orphans,
       COUNT(*) FILTER (WHERE o.customer_id IS NULL) AS null_refs
FROM cur_orders o LEFT JOIN cur_customers c ON o.customer_id = c.customer_id
UNION ALL
SELECT 'orders.store_id', COUNT(o.store_id),
       COUNT(*) FILTER (WHERE o.store_id IS NOT NULL AND s.store_id IS NULL), COUNT(*) FILTER (WHERE o.store_id IS NULL)
FROM cur_orders o LEFT JOIN cur_stores s ON o.store_id = s.store_id
UNION ALL
SELECT 'order_items.order_id', COUNT(l.order_id),
       COUNT(*) FILTER (WHERE l.order_id IS NOT NULL AND o.order_id IS NULL), COUNT(*) FILTER (WHERE l.order_id IS NULL)
FROM cur_order_items l LEFT JOIN cur_orders o ON l.order_id = o.order_id
UNION ALL
SELECT 'order_items.product_id', COUNT(l.product_id),
       COUNT(*) FILTER (WHERE l.product_id IS NOT NULL AND p.product_id IS NULL), COUNT(*) FILTER (WHERE l.product_id IS NULL)
FROM cur_order_items l LEFT JOIN cur_products p ON l.product_id = p.product_id
