SELECT dt, id AS product_id, title, price, category, description, rating_rate, rating_count,
    given - list_count([id, price, rating_rate, rating_count]) AS failed_casts
FROM (
    SELECT {lenient_numbers}
    FROM (SELECT *, list_count([id, price, rating_rate, rating_count]) AS given FROM raw_products_text)
)
