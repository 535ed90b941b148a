SELECT product_id, run_id, title, price, category, description, rating_rate, rating_count,
    started_at AS valid_from, lead(started_at) OVER (PARTITION BY product_id ORDER BY turn) AS valid_to
FROM (
    SELECT * FROM ({staging_at_each_run})
    WHERE job_name = 'snapshot'
    QUALIFY lag({tracked}) OVER (PARTITION BY product_id ORDER BY turn) IS DISTINCT FROM {tracked}
)
