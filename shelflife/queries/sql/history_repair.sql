WITH one_per_start AS (
    SELECT * FROM product_history
    WHERE product_id IS NOT NULL
    QUALIFY scd_id = max(scd_id) OVER (PARTITION BY product_id, valid_from)
),
changing AS (
    SELECT * FROM one_per_start
    QUALIFY lag({tracked}) OVER (PARTITION BY product_id ORDER BY valid_from) IS DISTINCT FROM {tracked}
)
SELECT * REPLACE (lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to) FROM changing
