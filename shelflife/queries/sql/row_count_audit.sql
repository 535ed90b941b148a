SELECT 'raw' AS layer, count(*) AS row_count, count(*) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids
FROM raw_products
UNION ALL
SELECT 'staging', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM stg_products
UNION ALL
SELECT 'history', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM product_history
UNION ALL
SELECT 'open_versions', count(*), count(*) - count(product_id), count(DISTINCT product_id) FROM product_history
WHERE valid_to IS NULL
