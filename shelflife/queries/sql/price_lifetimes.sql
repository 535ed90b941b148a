WITH versions AS ({numbered_versions}),
starts AS (
    SELECT * FROM versions QUALIFY n = 1 OR lag(price) OVER (PARTITION BY product_id ORDER BY n) IS DISTINCT FROM price
),
spells AS (
    SELECT category, ends, coalesce(ends, (SELECT max(valid_from) FROM versions))::DATE - valid_from::DATE AS length_days
    FROM (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY n) AS ends FROM starts)
    WHERE price IS NOT NULL
),
lengths AS (
    SELECT category, length_days,
        (
            SELECT count(*) FROM spells AS other
            WHERE other.category IS NOT DISTINCT FROM ended.category AND other.length_days >= ended.length_days
        ) AS at_risk,
        count(*) AS ended
    FROM spells AS ended
    WHERE ends IS NOT NULL
    GROUP BY category, length_days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY length_days) AS survival FROM lengths
