WITH days AS (SELECT * FROM ({dump_days}) WHERE previous_dt IS NOT NULL),
prices AS (
    SELECT dt, id, max(price) AS price, min(dt) OVER (PARTITION BY id) AS first_seen
    FROM raw_products
    WHERE id IS NOT NULL
    GROUP BY dt, id
),
newer AS (SELECT prices.* FROM days JOIN prices USING (dt)),
older AS (SELECT prices.* REPLACE (days.dt AS dt) FROM days JOIN prices ON prices.dt = days.previous_dt)
SELECT dt, id,
    CASE WHEN newer.first_seen IS NULL THEN 'removed'
         WHEN newer.first_seen = dt THEN 'added'
         WHEN older.first_seen IS NULL THEN 'returned'
         WHEN older.price IS DISTINCT FROM newer.price THEN 'repriced' END AS change_type,
    older.price AS old_price, newer.price AS new_price
FROM older FULL JOIN newer USING (dt, id)
WHERE change_type IS NOT NULL
