-- needs: fact_sales
-- Customers and revenue per year, state at order time and yearly spend band (low < 500, mid < 2000, else high).
WITH yearly AS (
    SELECT CAST(year(order_date_key) AS INTEGER) AS year, customer_id, customer_state,
           SUM(COALESCE(net_sales_amount, 0)) AS yearly_net
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND order_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT year, customer_state,
       CASE WHEN yearly_net < 500.00 THEN 'low' WHEN yearly_net < 2000.00 THEN 'mid' ELSE 'high' END AS band,
       COUNT(*) AS customers, CAST(SUM(yearly_net) AS DECIMAL(38,2)) AS net_sales
FROM yearly
GROUP BY ALL
