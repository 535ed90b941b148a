SELECT category, count(*) AS rated_products, sum(rating_count)::BIGINT AS total_ratings,
    avg(rating_rate) AS plain_rating, sum(rating_rate * rating_count) / sum(rating_count) AS weighted_rating,
    first(product_id ORDER BY rating_count DESC, product_id) AS top_product_id
FROM stg_products
WHERE product_id IS NOT NULL AND rating_rate BETWEEN 0 AND 5 AND rating_count BETWEEN 1 AND 4294967295
GROUP BY category
