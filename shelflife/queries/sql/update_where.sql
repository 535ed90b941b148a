SELECT * REPLACE (if(product_id = 1, 1.23, price) AS price) FROM stg_products
