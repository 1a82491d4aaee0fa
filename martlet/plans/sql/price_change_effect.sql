-- needs: fact_sales, product_price_changes
-- Sales of a product in the 30 days before and after each change of its list price.
SELECT c.product_id, c.changed_at, c.old_price, c.new_price,
       CAST(COALESCE(SUM(quantity) FILTER (order_date < changed_at), 0) AS BIGINT) AS quantity_before,
       CAST(COALESCE(SUM(quantity) FILTER (order_date >= changed_at), 0) AS BIGINT) AS quantity_after,
       CAST(COALESCE(SUM(net_sales_amount) FILTER (order_date < changed_at), 0) AS DECIMAL(38,2)) AS net_before,
       CAST(COALESCE(SUM(net_sales_amount) FILTER (order_date >= changed_at), 0) AS DECIMAL(38,2)) AS net_after
FROM product_price_changes c
LEFT JOIN fact_sales f ON f.product_id = c.product_id AND order_date >= changed_at - INTERVAL 30 DAY
    AND order_date < changed_at + INTERVAL 30 DAY
GROUP BY c.product_id, c.changed_at, c.old_price, c.new_price
