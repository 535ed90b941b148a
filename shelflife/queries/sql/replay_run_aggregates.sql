SELECT category, started_at::DATE AS agg_date, {daily_measures}
FROM ({staging_at_each_run})
WHERE job_name = 'aggregate'
GROUP BY category, agg_date, turn
QUALIFY category IS NULL OR turn = max(turn) OVER (PARTITION BY category, agg_date)
