SELECT * EXCLUDE (stg_updated_at, updated_at, valid_to) FROM product_history WHERE valid_to IS NULL
