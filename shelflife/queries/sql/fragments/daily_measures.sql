count(*) AS product_count,
round(avg(price)::DECIMAL(38, 8), 2)::DOUBLE AS avg_price,
min(price) AS min_price,
max(price) AS max_price,
round(avg(rating_rate)::DECIMAL(38, 8), 2)::DOUBLE AS avg_rating
