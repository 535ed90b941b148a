WITH counts AS (
    SELECT dt AS seen_on, category, count(DISTINCT id) AS seen FROM raw_products WHERE id IS NOT NULL GROUP BY ALL
)
SELECT dt, category, coalesce(max(seen) FILTER (seen_on = dt), 0) AS products,
    median(seen) FILTER (seen_on < dt) AS usual_products, coalesce(products < 0.8 * usual_products, false) AS is_short
FROM (SELECT DISTINCT dt FROM raw_products) JOIN counts ON seen_on BETWEEN dt - 7 AND dt
GROUP BY dt, category
