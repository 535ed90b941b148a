WITH latest_edits AS (
    SELECT * FROM price_edits
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY requested_at DESC, edit_id DESC) = 1
),
products AS (
    SELECT product_id, price, new_price, edit_id IS NOT NULL AND new_price IS DISTINCT FROM price AS changes
    FROM stg_products LEFT JOIN latest_edits USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT product_id, price, TIMESTAMP '2026-01-01' AS valid_from, if(changes, TIMESTAMP '2026-01-02', NULL) AS valid_to
FROM products
UNION ALL
SELECT product_id, new_price, TIMESTAMP '2026-01-02', NULL FROM products WHERE changes
