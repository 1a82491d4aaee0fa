-- Current status of every order: the latest-landed row's status and date, with delivery counts.
SELECT order_id,
       arg_max_null(order_date, landed_at) AS order_date,
       arg_max_null(order_status, landed_at) AS order_status,
       COUNT(*) AS deliveries,
       COUNT(DISTINCT order_status) AS status_values,
       MIN(landed_at) AS first_landed_at,
       MAX(landed_at) AS last_landed_at
FROM raw_orders
GROUP BY order_id
