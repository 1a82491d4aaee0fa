-- Customer history driven by updated_at: a row opens a version when its change time is later than every earlier one.
WITH src AS (
    SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_email, customer_street,
           customer_city, customer_state, customer_zipcode, updated_at, extracted_at
    FROM customer_extracts
    WHERE customer_id IS NOT NULL AND extracted_at IS NOT NULL AND updated_at IS NOT NULL
), cmp AS (
    SELECT *, MAX(updated_at) OVER (PARTITION BY customer_id ORDER BY extracted_at, updated_at
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM src
), opened AS (
    SELECT * FROM cmp WHERE prior_max IS NULL OR updated_at > prior_max
)
SELECT customer_id, customer_fname, customer_lname, customer_email, customer_street, customer_city,
       customer_state, customer_zipcode,
       updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at) AS valid_to,
       md5(CAST(customer_id AS VARCHAR) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       updated_at AS scd_updated_at
FROM opened
