-- needs: fact_sales
-- Fact lines with at least one version missing at order time, naming what is missing.
SELECT order_item_id, order_id, customer_id, product_id, category_id,
       concat_ws(',', CASE WHEN customer_key IS NULL THEN 'customer' END,
                      CASE WHEN product_key IS NULL THEN 'product' END,
                      CASE WHEN category_key IS NULL THEN 'category' END,
                      CASE WHEN department_key IS NULL THEN 'department' END) AS missing
FROM fact_sales
WHERE customer_key IS NULL OR product_key IS NULL OR category_key IS NULL OR department_key IS NULL
