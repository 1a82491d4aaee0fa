-- needs: fact_sales
-- Sales totals per calendar month of the order date.
SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(gross_sales_amount) AS DECIMAL(38,2)) AS gross_sales, CAST(SUM(discount_amount) AS DECIMAL(38,2)) AS discount,
       CAST(SUM(net_sales_amount) AS DECIMAL(38,2)) AS net_sales
FROM fact_sales
GROUP BY ALL
