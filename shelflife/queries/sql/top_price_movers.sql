WITH versions AS ({numbered_versions}),
changes AS (
    SELECT b.category, b.scd_id, b.product_id, b.valid_from AS changed_at, a.price AS old_price, b.price AS new_price,
        greatest(a.price, b.price) / least(a.price, b.price) AS factor
    FROM versions AS a JOIN versions AS b ON b.product_id = a.product_id AND b.n = a.n + 1
    WHERE a.price > 0 AND b.price > 0 AND a.price <> b.price
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY factor DESC, scd_id) AS place, * EXCLUDE (category)
FROM changes
QUALIFY place <= 10
