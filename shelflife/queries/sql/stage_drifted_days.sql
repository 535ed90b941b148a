SELECT id AS product_id, title, price, category, description, rating_rate, rating_count, dt::TIMESTAMP AS stg_updated_at
FROM (SELECT * FROM raw_products UNION ALL SELECT {lenient_numbers} FROM raw_products_text)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, {greatest_first}) = 1
