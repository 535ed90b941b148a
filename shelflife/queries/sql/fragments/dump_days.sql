SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM raw_products)
