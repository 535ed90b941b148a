WITH in_force AS (
    SELECT *, {tracked} AS tracked
    FROM product_history
    JOIN (VALUES ('start', TIMESTAMP '2025-11-01'), ('end', TIMESTAMP '2025-12-01')) AS moments(side, moment)
        ON valid_from <= moment AND coalesce(valid_to > moment, true)
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, product_id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT product_id,
    CASE WHEN a.scd_id IS NULL THEN 'added' WHEN b.scd_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    a.scd_id AS old_scd_id, b.scd_id AS new_scd_id,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
        CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
        CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
        CASE WHEN a.rating_rate IS DISTINCT FROM b.rating_rate THEN 'rating_rate' END,
        CASE WHEN a.rating_count IS DISTINCT FROM b.rating_count THEN 'rating_count' END
    ) END AS changed_columns
FROM (FROM in_force WHERE side = 'start') AS a FULL JOIN (FROM in_force WHERE side = 'end') AS b USING (product_id)
WHERE a.tracked IS DISTINCT FROM b.tracked
