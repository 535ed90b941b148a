WITH batch AS (
    SELECT id AS product_id, title, price, category, description, rating_rate, rating_count,
        dt::TIMESTAMP AS stg_updated_at
    FROM raw_products
    WHERE dt = (SELECT min(dt) FROM raw_products)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {greatest_first}) = 1
)
SELECT *, if(product_id IN (SELECT product_id FROM stg_products), 'updated', 'inserted') AS merge_action FROM batch
UNION ALL
SELECT *, 'kept' FROM stg_products ANTI JOIN batch USING (product_id)
