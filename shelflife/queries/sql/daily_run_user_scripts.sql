WITH raw_products AS (SELECT {lenient_numbers} FROM ({payload_objects}) WHERE is_latest)
SELECT run_date, category, count(*) AS versions,
    count(*) FILTER (valid_to IS NULL OR valid_to > run_date) AS open_versions, count(DISTINCT product_id) AS products
FROM ({feed_versions})
JOIN (SELECT DISTINCT dt AS run_date FROM api_responses) ON valid_from <= run_date
WHERE product_id >= 0 AND title IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
    AND coalesce(rating_count, 0) BETWEEN 0 AND 4294967295
GROUP BY run_date, category
