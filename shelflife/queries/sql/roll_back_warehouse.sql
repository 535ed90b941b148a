WITH history AS (
    SELECT * REPLACE (CASE WHEN valid_to <= '2025-12-15 12:00:00' THEN valid_to END AS valid_to)
    FROM product_history
    WHERE valid_from <= '2025-12-15 12:00:00'
),
restored AS (
    SELECT * EXCLUDE (scd_id, updated_at, valid_from, valid_to)
    FROM history
    WHERE valid_to IS NULL
        AND product_id IN (SELECT product_id FROM stg_products WHERE stg_updated_at > '2025-12-15 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, scd_id DESC) = 1
)
SELECT 'history' AS layer, * FROM history
UNION ALL BY NAME
SELECT 'staging' AS layer, * FROM stg_products WHERE stg_updated_at <= '2025-12-15 12:00:00'
UNION ALL BY NAME
SELECT 'staging' AS layer, * FROM restored
