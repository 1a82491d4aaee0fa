-- Labelled row count of each raw table.
SELECT 'orders' AS table_name, COUNT(*) AS record_count FROM raw_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM raw_order_items
UNION ALL SELECT 'customers', COUNT(*) FROM raw_customers
UNION ALL SELECT 'products', COUNT(*) FROM raw_products
UNION ALL SELECT 'categories', COUNT(*) FROM raw_categories
UNION ALL SELECT 'departments', COUNT(*) FROM raw_departments
