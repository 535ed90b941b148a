WITH today AS ({year_end_prices})
SELECT * FROM today
UNION ALL
SELECT * FROM price_daily_agg ANTI JOIN today USING (category, agg_date)
