SELECT dt, id, title, price, category, description, rating_rate, rating_count,
    count(*) OVER delivery AS copies,
    count(DISTINCT (title, price, category, description, rating_rate, rating_count)) OVER delivery AS variants
FROM raw_products
WINDOW delivery AS (PARTITION BY dt, id)
QUALIFY row_number() OVER (PARTITION BY dt, id ORDER BY {greatest_first}) = 1
