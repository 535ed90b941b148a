SELECT edit_id, e.product_id, requested_at, new_price, scd_id, category, price AS old_price,
    new_price / nullif(price, 0) AS price_ratio
FROM price_edits AS e
LEFT JOIN product_history AS h
    ON h.product_id = e.product_id AND valid_from <= requested_at AND coalesce(valid_to, 'infinity') > requested_at
QUALIFY row_number() OVER (PARTITION BY edit_id ORDER BY valid_from DESC, scd_id DESC) = 1
