-- Builds on: fact_order_lines, dim_customers, dim_products, dim_stores
-- Order lines with the start of the customer, product and store version valid when they were ordered.
SELECT f.order_id, f.order_item_id, f.order_timestamp, f.customer_id, c.valid_from AS customer_valid_from,
       f.product_id, p.valid_from AS product_valid_from, f.store_id, s.valid_from AS store_valid_from, f.quantity, f.line_amount
FROM fact_order_lines f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id AND c.valid_from <= f.order_timestamp AND f.order_timestamp < c.valid_to
LEFT JOIN dim_products p ON f.product_id = p.product_id AND p.valid_from <= f.order_timestamp AND f.order_timestamp < p.valid_to
LEFT JOIN dim_stores s ON f.store_id = s.store_id AND s.valid_from <= f.order_timestamp AND f.order_timestamp < s.valid_to
