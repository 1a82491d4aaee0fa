-- needs: snap_products
-- The open version of every product.
SELECT * FROM snap_products WHERE valid_to IS NULL
