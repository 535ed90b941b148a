-- Each category's share of the catalogue and its rank by size.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:target || '.category_shares') (
    category STRING,
    product_count BIGINT,
    product_share DOUBLE,
    size_rank BIGINT
) USING parquet LOCATION 'category_shares';

-- The ranking runs over the distinct sizes, not the categories: n products allow fewer than sqrt(2n) of those.
INSERT OVERWRITE IDENTIFIER(:target || '.category_shares')
WITH sizes AS (
    SELECT product_count, count(*) AS categories
    FROM IDENTIFIER(:target || '.category_counts')
    GROUP BY product_count
),
ranked_sizes AS (
    SELECT
        product_count,
        product_count / sum(product_count * categories) OVER () AS product_share,
        1 + sum(categories) OVER (ORDER BY product_count DESC) - categories AS size_rank
    FROM sizes
)
SELECT category, product_count, product_share, size_rank
FROM IDENTIFIER(:target || '.category_counts')
JOIN ranked_sizes USING (product_count);
