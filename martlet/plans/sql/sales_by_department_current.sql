-- needs: fact_sales, dim_products, dim_categories, dim_departments
-- All sales restated under the open product, category and department versions.
SELECT g.department_id, d.department_name,
       COUNT(*) AS lines, COUNT(DISTINCT f.order_id) AS orders, CAST(SUM(f.quantity) AS BIGINT) AS quantity,
       CAST(SUM(f.gross_sales_amount) AS DECIMAL(38,2)) AS gross_sales,
       CAST(SUM(f.discount_amount) AS DECIMAL(38,2)) AS discount,
       CAST(SUM(f.net_sales_amount) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales f
LEFT JOIN (SELECT * FROM dim_products WHERE valid_to IS NULL) p ON p.product_id = f.product_id
LEFT JOIN (SELECT * FROM dim_categories WHERE valid_to IS NULL) g ON g.category_id = p.category_id
LEFT JOIN (SELECT * FROM dim_departments WHERE valid_to IS NULL) d ON d.department_id = g.department_id
GROUP BY g.department_id, d.department_name
