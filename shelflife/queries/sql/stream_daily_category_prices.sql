SELECT category, dt AS agg_date, {daily_measures} FROM ({daily_observations}) GROUP BY category, dt
