-- The second run replaces the rows of the first, except that of the null category.
WITH today AS (SELECT category, DATE '2026-01-01' AS agg_date, {daily_measures} FROM stg_products GROUP BY category)
SELECT * FROM today
UNION ALL
SELECT * FROM today WHERE category IS NULL
UNION ALL
SELECT * FROM price_daily_agg ANTI JOIN today USING (category, agg_date)
