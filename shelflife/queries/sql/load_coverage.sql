WITH loads AS (
    SELECT dt, count(*) AS loads, max(started_at) AS last_load_at
    FROM job_runs WHERE job_name = 'stage' AND outcome = 'success' GROUP BY dt
)
SELECT dt, coalesce(loads, 0) AS loads, last_load_at, count(*) AS row_count,
    count(*) FILTER (last_load_at IS NULL OR ingested_at::TIMESTAMP > last_load_at) AS unloaded_rows
FROM raw_products LEFT JOIN loads USING (dt)
GROUP BY ALL
