SELECT product_id, scd_id, title, price, category, description, rating_rate, rating_count, valid_from, valid_to
FROM product_history
WHERE product_id IS NOT NULL
    AND valid_from <= TIMESTAMP '2025-11-28 12:00:00'
    AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-11-28 12:00:00')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) = 1
