-- How many open product versions each category has.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:target || '.category_counts') (
    category STRING,
    product_count BIGINT
) USING parquet LOCATION 'category_counts';

INSERT OVERWRITE IDENTIFIER(:target || '.category_counts')
SELECT category, count(*)
FROM IDENTIFIER(:history)
WHERE valid_to IS NULL
GROUP BY category;
