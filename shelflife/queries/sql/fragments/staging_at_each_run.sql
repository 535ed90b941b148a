-- What staging held when each successful run started.
WITH runs AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn FROM job_runs WHERE outcome = 'success'
)
SELECT run.turn, run.run_id, run.job_name, run.started_at, seen.* EXCLUDE (dt)
FROM runs AS run
JOIN runs AS earlier ON earlier.job_name = 'stage' AND earlier.turn < run.turn
JOIN ({daily_observations}) AS seen ON seen.dt = earlier.dt
QUALIFY earlier.turn = max(earlier.turn) OVER (PARTITION BY run.turn, seen.product_id)
