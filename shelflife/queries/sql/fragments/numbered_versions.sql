SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS n, {tracked} AS tracked
FROM product_history
WHERE product_id IS NOT NULL
