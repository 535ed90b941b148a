-- Staging with the feed's latest row of each product in it.
WITH latest AS (
    SELECT * EXCLUDE (dt), dt::TIMESTAMP AS stg_updated_at FROM ({daily_observations})
    QUALIFY dt = max(dt) OVER (PARTITION BY product_id)
)
SELECT * FROM latest
UNION ALL
SELECT * FROM stg_products WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM latest)
