count(*) AS product_count,
coalesce(round_even((TRY_CAST(avg(price) AS DECIMAL(30, 8)) * 100)::DOUBLE, 0) / 100, avg(price)) AS avg_price,
min(price) AS min_price,
max(price) AS max_price,
coalesce(round_even((TRY_CAST(avg(rating_rate) AS DECIMAL(30, 8)) * 100)::DOUBLE, 0) / 100, avg(rating_rate))
    AS avg_rating,
sum(rating_count)::BIGINT AS total_ratings
