-- The demonstration model: the raw orders table unchanged.
SELECT * FROM raw_orders
