WITH versions AS ({numbered_versions})
SELECT date_trunc('month', b.valid_from)::DATE AS month_start, a.category AS from_category, b.category AS to_category,
    count(*) AS moves, count(DISTINCT a.product_id) AS products
FROM versions AS a JOIN versions AS b ON b.product_id = a.product_id AND b.n = a.n + 1
WHERE a.category IS DISTINCT FROM b.category
GROUP BY ALL
