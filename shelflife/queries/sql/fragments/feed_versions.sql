-- The versions that the daily observations open, with dates as bounds.
SELECT * EXCLUDE (dt), dt AS valid_from, lead(dt) OVER (PARTITION BY product_id ORDER BY dt) AS valid_to
FROM (
    SELECT * FROM ({daily_observations})
    QUALIFY lag({tracked}) OVER (PARTITION BY product_id ORDER BY dt) IS DISTINCT FROM {tracked}
)
