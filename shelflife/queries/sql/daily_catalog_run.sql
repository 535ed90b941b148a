WITH raw_products AS (SELECT {lenient_numbers} FROM ({payload_objects}) WHERE is_latest)
SELECT category, {summary_measures}, (SELECT max(dt)::TIMESTAMP FROM api_responses) AS computed_at
FROM ({feed_versions})
WHERE valid_to IS NULL AND product_id >= 0
    AND title IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL AND description IS NOT NULL
    AND coalesce(rating_count, 0) BETWEEN 0 AND 4294967295
GROUP BY category
