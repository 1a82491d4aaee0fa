-- Staged customers: all nine columns, every raw row kept.
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_password, customer_street,
       customer_city, customer_state, customer_zipcode
FROM raw_customers
