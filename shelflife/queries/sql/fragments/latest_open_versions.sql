SELECT * FROM product_history
WHERE valid_to IS NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) = 1
