WITH punctual AS (SELECT * FROM raw_products WHERE ingested_at::DATE <= dt),
first_history AS (WITH raw_products AS (FROM punctual) FROM ({feed_versions})),
full_history AS ({feed_versions})
SELECT full_history.*,
    CASE WHEN first_history.product_id IS NULL THEN 'added'
         WHEN first_history IS DISTINCT FROM full_history THEN 'altered'
         ELSE 'kept' END AS revision
FROM full_history
LEFT JOIN first_history
    ON first_history.product_id = full_history.product_id AND first_history.valid_from = full_history.valid_from
