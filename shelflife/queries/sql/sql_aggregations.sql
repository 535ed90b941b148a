SELECT category, count(*) AS product_count,
    count(*) / sum(count(*)) OVER () AS product_share, rank() OVER (ORDER BY count(*) DESC) AS size_rank
FROM product_history
WHERE valid_to IS NULL
GROUP BY category
