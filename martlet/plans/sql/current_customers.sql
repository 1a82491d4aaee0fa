-- needs: snap_customers
-- The open version of every customer.
SELECT * FROM snap_customers WHERE valid_to IS NULL
