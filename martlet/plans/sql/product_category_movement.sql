-- needs: dim_products
-- Every version whose category differs from the previous version of the product.
SELECT product_id, prev AS old_category_id, category_id AS new_category_id, valid_from AS changed_at
FROM (SELECT *, LAG(category_id) OVER w AS prev, LAG(valid_from) OVER w AS prev_from
      FROM dim_products WINDOW w AS (PARTITION BY product_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL AND category_id IS DISTINCT FROM prev
