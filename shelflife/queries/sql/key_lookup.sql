SELECT product_id, price FROM stg_products WHERE product_id = 1
