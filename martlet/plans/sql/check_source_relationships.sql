-- Orphan and NULL keys of the five natural-key links between the staged source tables.
SELECT 'orders.order_customer_id -> customers.customer_id' AS relationship, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE c.order_customer_id IS NOT NULL
                        AND c.order_customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS orphans,
       COUNT(*) FILTER (WHERE c.order_customer_id IS NULL) AS null_keys
FROM raw_orders c
UNION ALL
SELECT 'order_items.order_item_order_id -> orders.order_id', COUNT(*),
       COUNT(*) FILTER (WHERE c.order_item_order_id IS NOT NULL
                        AND c.order_item_order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE c.order_item_order_id IS NULL)
FROM raw_order_items c
UNION ALL
SELECT 'order_items.order_item_product_id -> products.product_id', COUNT(*),
       COUNT(*) FILTER (WHERE c.order_item_product_id IS NOT NULL
                        AND c.order_item_product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE c.order_item_product_id IS NULL)
FROM raw_order_items c
UNION ALL
SELECT 'products.product_category_id -> categories.category_id', COUNT(*),
       COUNT(*) FILTER (WHERE c.product_category_id IS NOT NULL
                        AND c.product_category_id NOT IN (SELECT category_id FROM raw_categories WHERE category_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE c.product_category_id IS NULL)
FROM raw_products c
UNION ALL
SELECT 'categories.category_department_id -> departments.department_id', COUNT(*),
       COUNT(*) FILTER (WHERE c.category_department_id IS NOT NULL
                        AND c.category_department_id NOT IN (SELECT department_id FROM raw_departments WHERE department_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE c.category_department_id IS NULL)
FROM raw_categories c
