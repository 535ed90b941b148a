WITH priced AS (SELECT product_id, category, price FROM stg_products WHERE product_id IS NOT NULL AND price IS NOT NULL),
quartiles AS (
    SELECT category,
        list(price ORDER BY price)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(price ORDER BY price)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY category
)
SELECT priced.*, q1, q3,
    CASE WHEN price < q1 - 3 * (q3 - q1) THEN 'low' WHEN price > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM priced JOIN quartiles ON quartiles.category IS NOT DISTINCT FROM priced.category
WHERE side IS NOT NULL
