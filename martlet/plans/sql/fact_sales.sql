-- needs: dim_customers, dim_products, dim_categories, dim_departments
-- Sales fact: latest item and order rows joined, each line resolved to the versions valid at order time.
WITH o AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY landed_at DESC) AS rn FROM raw_orders)
    WHERE rn = 1
), i AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY order_item_id ORDER BY landed_at DESC) AS rn FROM raw_order_items)
    WHERE rn = 1
)
SELECT i.order_item_id, o.order_id, o.order_date, CAST(o.order_date AS DATE) AS order_date_key, o.order_status,
       c.customer_key, p.product_key, g.category_key, d.department_key,
       o.order_customer_id AS customer_id, i.order_item_product_id AS product_id,
       p.category_id, g.department_id,
       c.customer_fname, c.customer_lname, c.customer_city, c.customer_state, c.customer_zipcode,
       p.product_name, p.product_price AS current_product_price, g.category_name, d.department_name,
       i.order_item_quantity AS quantity, i.order_item_product_price AS unit_price,
       CAST(i.order_item_quantity * i.order_item_product_price AS DECIMAL(18,2)) AS gross_sales_amount,
       i.order_item_subtotal AS net_sales_amount,
       CAST(i.order_item_quantity * i.order_item_product_price - i.order_item_subtotal AS DECIMAL(18,2))
           AS discount_amount,
       TIMESTAMP '2025-01-01 02:00:00' AS loaded_at
FROM i
JOIN o ON i.order_item_order_id = o.order_id
LEFT JOIN dim_customers c ON c.customer_id = o.order_customer_id
     AND o.order_date >= c.valid_from AND (c.valid_to IS NULL OR o.order_date < c.valid_to)
LEFT JOIN dim_products p ON p.product_id = i.order_item_product_id
     AND o.order_date >= p.valid_from AND (p.valid_to IS NULL OR o.order_date < p.valid_to)
LEFT JOIN dim_categories g ON g.category_id = p.category_id
     AND o.order_date >= g.valid_from AND (g.valid_to IS NULL OR o.order_date < g.valid_to)
LEFT JOIN dim_departments d ON d.department_id = g.department_id
     AND o.order_date >= d.valid_from AND (d.valid_to IS NULL OR o.order_date < d.valid_to)
