WITH seen AS (SELECT *, {tracked} AS tracked FROM ({daily_observations})),
turning_points AS (
    SELECT *
    FROM (SELECT DISTINCT product_id FROM seen)
    CROSS JOIN (SELECT DISTINCT dt FROM raw_products)
    LEFT JOIN seen USING (product_id, dt)
    QUALIFY lag(tracked) OVER (PARTITION BY product_id ORDER BY dt) IS DISTINCT FROM tracked
)
SELECT product_id, title, price, category, description, rating_rate, rating_count,
    dt AS valid_from,
    lead(dt) OVER in_turn AS valid_to,
    CASE WHEN lead(tracked) OVER in_turn IS NOT NULL THEN 'changed' WHEN valid_to IS NOT NULL THEN 'delisted' END
        AS end_reason
FROM turning_points
WINDOW in_turn AS (PARTITION BY product_id ORDER BY dt)
QUALIFY tracked IS NOT NULL
