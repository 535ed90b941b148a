SELECT product_id AS id, title AS msg FROM stg_products UNION ALL SELECT 1, 'hello'
