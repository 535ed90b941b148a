WITH run AS (
    SELECT (max(moment)::DATE + 1)::TIMESTAMP AS run_time
    FROM (
        SELECT stg_updated_at AS moment FROM stg_products
        UNION ALL SELECT stg_updated_at FROM product_history
        UNION ALL SELECT valid_from FROM product_history
    )
),
changed AS (SELECT product_id FROM ({detected_changes}) WHERE change_type <> 'unchanged')
SELECT * EXCLUDE (run_time)
    REPLACE (if(valid_to IS NULL AND product_id IN (FROM changed), run_time, valid_to) AS valid_to)
FROM product_history, run
UNION ALL
SELECT md5(product_id || strftime(run_time, '|%Y-%m-%d %H:%M:%S')), stg_products.*, run_time, run_time, NULL
FROM stg_products, run
WHERE product_id IN (FROM changed)
