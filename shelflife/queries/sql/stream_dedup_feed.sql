SELECT DISTINCT dt, id, title, price, category, description, rating_rate, rating_count
FROM raw_products
WHERE id IS NOT NULL
