-- needs: fact_sales
-- Per month and state at order time: buying customers, and those who buy again the next month in any state.
WITH active AS (
    SELECT DISTINCT customer_id, customer_state, CAST(date_trunc('month', order_date_key) AS DATE) AS month
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL
)
SELECT month, customer_state, COUNT(*) AS customers, COUNT(*) FILTER (again) AS retained,
       COUNT(*) FILTER (again) / COUNT(*) AS retention
FROM (
    SELECT *, (customer_id, CAST(month + INTERVAL 1 MONTH AS DATE)) IN (SELECT (customer_id, month) FROM active) AS again
    FROM active
)
GROUP BY month, customer_state
