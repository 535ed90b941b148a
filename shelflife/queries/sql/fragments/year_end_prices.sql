SELECT category, DATE '2025-12-31' AS agg_date, {daily_measures} FROM stg_products GROUP BY category
