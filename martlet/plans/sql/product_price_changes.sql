-- needs: dim_products
-- Every version whose list price differs from the previous version of the product.
SELECT product_id, prev AS old_price, product_price AS new_price,
       CAST(product_price - prev AS DECIMAL(11,2)) AS change, valid_from AS changed_at
FROM (SELECT *, LAG(product_price) OVER w AS prev, LAG(valid_from) OVER w AS prev_from
      FROM dim_products WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND product_price IS DISTINCT FROM prev
