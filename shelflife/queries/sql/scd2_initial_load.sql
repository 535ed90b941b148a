SELECT md5(product_id || '|2026-01-01 00:00:00') AS scd_id, *,
    TIMESTAMP '2026-01-01' AS updated_at, TIMESTAMP '2026-01-01' AS valid_from, NULL::TIMESTAMP AS valid_to
FROM stg_products
WHERE product_id IS NOT NULL
