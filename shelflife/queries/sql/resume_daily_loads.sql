WITH opened AS (
    SELECT valid_from AS dt, count(*) FILTER (is_first) AS firsts, count(*) FILTER (NOT is_first) AS others
    FROM (SELECT *, valid_from = min(valid_from) OVER (PARTITION BY product_id) AS is_first FROM ({feed_versions}))
    GROUP BY valid_from
)
SELECT dt, raw_rows, rejected_rows, coalesce(firsts, 0) AS inserted, coalesce(others, 0) AS changed,
    (sum(inserted) OVER (ORDER BY dt))::BIGINT AS staged_rows,
    (sum(inserted + changed) OVER (ORDER BY dt))::BIGINT AS history_rows
FROM (SELECT dt, count(*) AS raw_rows, count(*) - count(id) AS rejected_rows FROM raw_products GROUP BY dt)
LEFT JOIN opened USING (dt)
