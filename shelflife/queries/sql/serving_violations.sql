SELECT scd_id, column_name, product_id, violation
FROM (
    SELECT scd_id, product_id,
        unnest(['product_id', 'title', 'price', 'category', 'description', 'rating_count']) AS column_name,
        unnest([
            CASE WHEN product_id IS NULL THEN 'null_value' WHEN product_id < 0 THEN 'out_of_range' END,
            if(title IS NULL, 'null_value', NULL),
            if(price IS NULL, 'null_value', NULL),
            if(category IS NULL, 'null_value', NULL),
            if(description IS NULL, 'null_value', NULL),
            if(rating_count < 0 OR rating_count > 4294967295, 'out_of_range', NULL)
        ]) AS violation
    FROM product_history
)
WHERE violation IS NOT NULL
