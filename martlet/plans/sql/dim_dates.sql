-- needs: fact_sales
-- One row per day between the first and last order day of the fact.
SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT MIN(order_date_key) AS lo, MAX(order_date_key) AS hi FROM fact_sales) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
