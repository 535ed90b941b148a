SELECT * REPLACE (
    date_trunc('second', stg_updated_at) AS stg_updated_at, date_trunc('second', updated_at) AS updated_at,
    date_trunc('second', valid_from) AS valid_from, date_trunc('second', valid_to) AS valid_to
)
FROM product_history
WHERE product_id >= 0 AND title IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
    AND coalesce(rating_count, 0) BETWEEN 0 AND 4294967295
