WITH calendar AS (SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM raw_products),
delivered AS (
    SELECT *,
        count(DISTINCT (title, price, category, description, rating_rate, rating_count)) OVER (PARTITION BY dt, id)
            AS variants
    FROM raw_products
)
SELECT dt,
    count(variants) AS row_count,
    count(variants) FILTER (id IS NULL) AS null_ids,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT id) FILTER (variants > 1) AS conflicting_ids,
    count(variants) FILTER (title IS NULL OR replace(title, ' ', '') = '') AS blank_titles,
    count(variants) FILTER (price IS NULL OR price <= 0) AS bad_prices,
    count(*) FILTER (rating_rate < 0 OR rating_rate > 5 OR rating_count < 0 OR rating_count > 4294967295) AS bad_ratings,
    count(*) FILTER (ingested_at::DATE > dt) AS late_rows
FROM calendar LEFT JOIN delivered USING (dt)
GROUP BY dt
