WITH versions AS (
    SELECT *, lag(price) OVER in_turn AS old_price, lead(valid_from) OVER in_turn AS ends
    FROM ({numbered_versions})
    WINDOW in_turn AS (PARTITION BY product_id ORDER BY n)
)
SELECT cut.scd_id, cut.product_id, cut.valid_from AS cut_at, cut.old_price, cut.price AS new_price,
    min(earlier.price) AS lowest_30d, cut.price < min(earlier.price) AS is_new_low
FROM versions AS cut
JOIN versions AS earlier
    ON earlier.product_id = cut.product_id AND earlier.n < cut.n AND earlier.ends > cut.valid_from - INTERVAL 720 HOUR
WHERE cut.price > 0 AND cut.price < cut.old_price AND earlier.price > 0
GROUP BY cut.scd_id, cut.product_id, cut.valid_from, cut.old_price, cut.price
