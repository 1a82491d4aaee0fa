-- needs: dim_customers
-- Every version whose street, city, state or zip code differs from the previous version of the customer.
SELECT customer_id, ps AS old_street, customer_street AS new_street, pc AS old_city, customer_city AS new_city,
       pt AS old_state, customer_state AS new_state, pz AS old_zipcode, customer_zipcode AS new_zipcode,
       valid_from AS changed_at
FROM (SELECT *, LAG(customer_street) OVER w AS ps, LAG(customer_city) OVER w AS pc,
             LAG(customer_state) OVER w AS pt, LAG(customer_zipcode) OVER w AS pz,
             LAG(valid_from) OVER w AS prev_from
      FROM dim_customers WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
WHERE prev_from IS NOT NULL
  AND (customer_street IS DISTINCT FROM ps OR customer_city IS DISTINCT FROM pc
       OR customer_state IS DISTINCT FROM pt OR customer_zipcode IS DISTINCT FROM pz)
