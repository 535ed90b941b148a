SELECT category, {summary_measures}
FROM (SELECT * FROM ({daily_observations}) QUALIFY dt = max(dt) OVER (PARTITION BY product_id))
GROUP BY category
