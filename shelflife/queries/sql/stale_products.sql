SELECT *
FROM (
    SELECT *, (SELECT max(dt) FROM raw_products) - last_seen AS days_unseen
    FROM (
        SELECT product_id, category, price,
            greatest(stg_updated_at::DATE, (SELECT max(dt) FROM raw_products WHERE id = product_id)) AS last_seen
        FROM stg_products
        WHERE product_id IS NOT NULL
    )
)
WHERE days_unseen >= 7
