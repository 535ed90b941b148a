WITH compared AS (
    SELECT dt, unnest(['id', 'price', 'rating_rate', 'rating_count']) AS column_name, unnest(given) AS value,
        unnest([id, price, rating_rate, rating_count]) AS number
    FROM (
        SELECT {lenient_numbers}
        FROM (SELECT *, [id, price, rating_rate, rating_count] AS given FROM raw_products_text)
    )
)
SELECT dt, column_name, value, count(*) AS occurrences
FROM compared
WHERE value IS NOT NULL AND number IS NULL
GROUP BY ALL
