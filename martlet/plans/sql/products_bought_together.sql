-- needs: fact_sales
-- Orders that hold both products of a pair, those that hold each, and how far the pair exceeds chance.
WITH held AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL),
per_product AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders * (SELECT COUNT(DISTINCT order_id) FROM held)::DOUBLE / (a.n * b.n) AS lift
FROM pairs JOIN per_product a ON a.product_id = product_a JOIN per_product b ON b.product_id = product_b
