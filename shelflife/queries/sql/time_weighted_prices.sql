WITH months AS (
    SELECT unnest(range(date_trunc('month', min(valid_from)), TIMESTAMP '2026-01-01', INTERVAL 1 MONTH)) AS opens
    FROM product_history
),
pieces AS (
    SELECT product_id, price, opens::DATE AS month_start,
        epoch_us(least(valid_to, opens + INTERVAL 1 MONTH)) - epoch_us(greatest(valid_from, opens)) AS micros
    FROM product_history, months
    WHERE product_id IS NOT NULL AND price IS NOT NULL
)
SELECT product_id, month_start, sum(micros) / 86400e6 AS covered_days, sum(price * micros) / sum(micros) AS avg_price,
    min(price) AS min_price, max(price) AS max_price
FROM pieces
WHERE micros > 0
GROUP BY product_id, month_start
