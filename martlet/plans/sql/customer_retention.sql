-- needs: fact_sales
-- Per month: buying customers, those buying again the next month, and the share retained.
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date_key) AS DATE) AS month
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL
)
SELECT a.month, COUNT(*) AS customers, COUNT(n.customer_id) AS retained,
       CAST(COUNT(n.customer_id) / COUNT(*) AS DECIMAL(9,4)) AS retention_rate
FROM active a
LEFT JOIN active n ON n.customer_id = a.customer_id AND n.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
GROUP BY a.month
