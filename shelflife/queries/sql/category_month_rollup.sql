SELECT ['category_month', 'category', 'month', 'total'][grouping(category, month_start) + 1] AS grain,
    category, month_start, sum(product_count)::BIGINT AS product_days,
    sum(avg_price * product_count) / nullif(sum(product_count) FILTER (avg_price IS NOT NULL), 0) AS avg_price,
    min(min_price) AS min_price, max(max_price) AS max_price
FROM (SELECT *, date_trunc('month', agg_date)::DATE AS month_start FROM price_daily_agg WHERE category IS NOT NULL)
GROUP BY CUBE (category, month_start)
HAVING count(*) > 0
