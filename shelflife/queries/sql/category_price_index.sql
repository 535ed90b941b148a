WITH prices AS (
    SELECT dt, category, id, max(price) AS price
    FROM raw_products
    WHERE id IS NOT NULL AND category IS NOT NULL AND price > 0
    GROUP BY dt, category, id
),
links AS (
    SELECT newer.category, newer.dt, count(older.price) AS matched_products,
        coalesce(geomean(newer.price / older.price), 1) AS daily_link
    FROM prices AS newer
    JOIN ({dump_days}) AS days USING (dt)
    LEFT JOIN prices AS older ON older.dt = days.previous_dt AND older.id = newer.id AND older.category = newer.category
    GROUP BY newer.category, newer.dt
)
SELECT *, 100 * product(daily_link) OVER (PARTITION BY category ORDER BY dt) AS price_index FROM links
