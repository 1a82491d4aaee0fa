-- needs: dim_customers
-- Customers as they stood at 2023-06-15 12:00:00.
SELECT customer_key, customer_id, customer_fname, customer_lname, customer_email, customer_street, customer_city,
       customer_state, customer_zipcode, valid_from, valid_to
FROM dim_customers
WHERE valid_from <= TIMESTAMP '2023-06-15 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-06-15 12:00:00' < valid_to)
