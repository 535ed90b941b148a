-- One row per product and day of the feed.
SELECT id AS product_id, dt, title, price, category, description, rating_rate, rating_count
FROM raw_products
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY {greatest_first}) = 1
