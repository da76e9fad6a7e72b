-- Five most frequent values of each join key in the order feeds, with their share.
WITH vals AS (
    SELECT 'orders' AS table_name, 'customer_id' AS column_name, customer_id AS value FROM bronze_orders
    UNION ALL SELECT 'orders', 'store_id', store_id FROM bronze_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM bronze_order_items
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM bronze_order_items
), totals AS (
    SELECT 'orders' AS table_name, COUNT(*) AS n FROM bronze_orders
    UNION ALL SELECT 'order_items', COUNT(*) FROM bronze_order_items
), counts AS (
    SELECT table_name, column_name, value, COUNT(*) AS rows FROM vals WHERE value IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.table_name, c.column_name, CAST(c.rank AS INTEGER) AS rank, c.value, c.rows, c.rows / t.n AS share FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, value) AS rank FROM counts
) c JOIN totals t USING (table_name) WHERE c.rank <= 5
