-- Builds on: dim_employees
-- Per store and day, the employees whose version at the end of the day names the store.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(MIN(valid_from) AS DATE), DATE '2026-09-30', INTERVAL 1 DAY)) AS DATE) AS day
    FROM dim_employees
),
stores AS (SELECT DISTINCT store_id FROM dim_employees WHERE store_id IS NOT NULL)
SELECT s.store_id, d.day, COUNT(e.employee_id) AS employees, COUNT(e.employee_id) FILTER (e.employee_is_active = 'Y') AS active_employees
FROM stores s CROSS JOIN days d LEFT JOIN dim_employees e
  ON e.store_id = s.store_id AND e.valid_from < d.day + INTERVAL 1 DAY AND d.day + INTERVAL 1 DAY <= e.valid_to
GROUP BY s.store_id, d.day
