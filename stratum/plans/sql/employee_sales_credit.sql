-- Builds on: fact_order_lines, dim_employees
-- Every order's revenue divided by the number of active staff that its store had when it was placed.
WITH placed AS (
    SELECT order_id, store_id, order_timestamp, COALESCE(SUM(line_amount), 0) AS revenue
    FROM fact_order_lines GROUP BY order_id, store_id, order_timestamp
),
staffed AS (
    SELECT p.*, e.employee_id, COUNT(e.employee_id) OVER (PARTITION BY p.order_id) AS staff
    FROM placed p LEFT JOIN dim_employees e
      ON e.store_id = p.store_id AND e.employee_is_active = 'Y'
     AND e.valid_from <= p.order_timestamp AND p.order_timestamp < e.valid_to
)
SELECT store_id, employee_id, COUNT(*) AS orders, SUM(CAST(revenue AS DOUBLE) / GREATEST(staff, 1)) AS revenue
FROM staffed GROUP BY store_id, employee_id
