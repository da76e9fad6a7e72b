-- Rows and distinct keys that landed per feed and day.
SELECT 'customers' AS table_name, CAST(landed_at AS DATE) AS landed_day, COUNT(*) AS row_count, COUNT(DISTINCT customer_id) AS keys FROM bronze_customers GROUP BY 2
UNION ALL SELECT 'stores', CAST(landed_at AS DATE), COUNT(*), COUNT(DISTINCT store_id) FROM bronze_stores GROUP BY 2
UNION ALL SELECT 'products', CAST(landed_at AS DATE), COUNT(*), COUNT(DISTINCT product_id) FROM bronze_products GROUP BY 2
UNION ALL SELECT 'employees', CAST(landed_at AS DATE), COUNT(*), COUNT(DISTINCT employee_id) FROM bronze_employees GROUP BY 2
UNION ALL SELECT 'orders', CAST(landed_at AS DATE), COUNT(*), COUNT(DISTINCT order_id) FROM bronze_orders GROUP BY 2
UNION ALL SELECT 'order_items', CAST(landed_at AS DATE), COUNT(*), COUNT(DISTINCT order_item_id) FROM bronze_order_items GROUP BY 2
