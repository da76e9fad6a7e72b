-- Revenue per order day from the rows landed by the end of that day, and from all rows.
WITH days AS (SELECT DISTINCT CAST(order_timestamp AS DATE) AS day FROM bronze_orders WHERE order_timestamp IS NOT NULL),
known_orders AS (
    SELECT d.day, r.order_id, r.order_timestamp
    FROM days d JOIN bronze_orders r ON r.landed_at < d.day + INTERVAL 1 DAY
    WHERE r.order_id IS NOT NULL AND r.updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.day, r.order_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.order_timestamp DESC NULLS LAST) = 1
),
known_lines AS (
    SELECT d.day, r.order_id, r.line_amount
    FROM days d JOIN bronze_order_items r ON r.landed_at < d.day + INTERVAL 1 DAY
    WHERE r.order_item_id IS NOT NULL AND r.updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.day, r.order_item_id
                               ORDER BY r.updated_timestamp DESC, r.landed_at DESC, r.order_id DESC NULLS LAST, r.line_amount DESC NULLS LAST) = 1
),
first_known AS (
    SELECT l.day, COUNT(*) AS lines, COALESCE(SUM(l.line_amount), 0) AS revenue
    FROM known_lines l JOIN known_orders o ON l.day = o.day AND l.order_id = o.order_id
    WHERE CAST(o.order_timestamp AS DATE) = o.day GROUP BY l.day
),
all_orders AS (
    SELECT order_id, CAST(order_timestamp AS DATE) AS day FROM bronze_orders
    WHERE order_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC, landed_at DESC, order_timestamp DESC NULLS LAST) = 1
),
all_lines AS (
    SELECT order_id, line_amount FROM bronze_order_items
    WHERE order_item_id IS NOT NULL AND updated_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id
                               ORDER BY updated_timestamp DESC, landed_at DESC, order_id DESC NULLS LAST, line_amount DESC NULLS LAST) = 1
),
known_now AS (
    SELECT o.day, COUNT(*) AS lines, COALESCE(SUM(l.line_amount), 0) AS revenue
    FROM all_lines l JOIN all_orders o ON l.order_id = o.order_id WHERE o.day IS NOT NULL GROUP BY o.day
)
SELECT day, COALESCE(f.lines, 0) AS first_lines, COALESCE(n.lines, 0) AS latest_lines,
       CAST(COALESCE(f.revenue, 0) AS DECIMAL(38,2)) AS first_revenue, CAST(COALESCE(n.revenue, 0) AS DECIMAL(38,2)) AS latest_revenue,
       CAST(COALESCE(n.revenue, 0) - COALESCE(f.revenue, 0) AS DECIMAL(38,2)) AS restated
FROM first_known f FULL JOIN known_now n USING (day)
