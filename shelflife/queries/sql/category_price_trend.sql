WITH series AS (
    SELECT category, agg_date, max(avg_price) AS avg_price
    FROM price_daily_agg
    WHERE category IS NOT NULL AND avg_price IS NOT NULL
    GROUP BY category, agg_date
)
SELECT a.category, a.agg_date, a.avg_price,
    avg(b.avg_price) FILTER (b.agg_date > a.agg_date - 7) AS avg_7d,
    count(*) FILTER (b.agg_date > a.agg_date - 7) AS days_7d,
    a.avg_price / nullif(max(b.avg_price) FILTER (b.agg_date = a.agg_date - 7), 0) AS week_ratio
FROM series AS a JOIN series AS b ON b.category = a.category AND b.agg_date BETWEEN a.agg_date - 7 AND a.agg_date
GROUP BY a.category, a.agg_date, a.avg_price
