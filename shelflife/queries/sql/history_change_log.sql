WITH versions AS ({numbered_versions}),
fields AS (
    SELECT b.scd_id, b.product_id, b.valid_from AS changed_at,
        unnest(['title', 'category', 'price', 'rating_rate', 'rating_count']) AS column_name,
        unnest([a.title, a.category, NULL, NULL, NULL]) AS old_text,
        unnest([b.title, b.category, NULL, NULL, NULL]) AS new_text,
        unnest([NULL, NULL, a.price, a.rating_rate, a.rating_count]) AS old_number,
        unnest([NULL, NULL, b.price, b.rating_rate, b.rating_count]) AS new_number
    FROM versions AS a JOIN versions AS b ON b.product_id = a.product_id AND b.n = a.n + 1
)
SELECT scd_id, column_name, product_id, changed_at, old_text, new_text, old_number, new_number
FROM fields
WHERE old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number
