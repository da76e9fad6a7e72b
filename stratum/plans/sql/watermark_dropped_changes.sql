-- Rows a strict daily watermark load never applies, per feed.
SELECT 'customers' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.customer_id) AS dropped_keys
FROM bronze_customers r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_customers)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_customers x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
UNION ALL
SELECT 'stores' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.store_id) AS dropped_keys
FROM bronze_stores r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_stores)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_stores x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
UNION ALL
SELECT 'employees' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.employee_id) AS dropped_keys
FROM bronze_employees r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_employees)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_employees x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
UNION ALL
SELECT 'products' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.product_id) AS dropped_keys
FROM bronze_products r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_products)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_products x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
UNION ALL
SELECT 'orders' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.order_id) AS dropped_keys
FROM bronze_orders r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_orders)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_orders x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
UNION ALL
SELECT 'order_items' AS table_name, COUNT(*) FILTER (WHERE r.updated_timestamp IS NULL) AS dropped_null, COUNT(*) FILTER (WHERE r.updated_timestamp IS NOT NULL) AS dropped_late, COUNT(DISTINCT r.order_item_id) AS dropped_keys
FROM bronze_order_items r
WHERE CAST(r.landed_at AS DATE) > (SELECT MIN(CAST(landed_at AS DATE)) FROM bronze_order_items)
  AND (r.updated_timestamp IS NULL OR r.updated_timestamp <= COALESCE((SELECT MAX(x.updated_timestamp) FROM bronze_order_items x WHERE CAST(x.landed_at AS DATE) < CAST(r.landed_at AS DATE)), TIMESTAMP '1900-01-01 00:00:00'))
