WITH changes AS (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from, scd_id) AS regular_price
    FROM product_history WHERE product_id IS NOT NULL
    QUALIFY regular_price IS DISTINCT FROM price
)
SELECT scd_id, product_id, valid_from AS started_at, lead(valid_from) OVER in_turn AS ended_at,
    regular_price, price AS sale_price, 1 - price / regular_price AS discount
FROM changes
WINDOW in_turn AS (PARTITION BY product_id ORDER BY valid_from, scd_id)
QUALIFY price > 0 AND price < regular_price AND lead(price) OVER in_turn = regular_price
