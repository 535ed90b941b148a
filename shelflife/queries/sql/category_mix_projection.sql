WITH RECURSIVE steps AS (
    SELECT max(category) AS source, lead(max(category)) OVER (PARTITION BY id ORDER BY dt) AS target
    FROM raw_products
    WHERE id IS NOT NULL AND category IS NOT NULL
    GROUP BY id, dt
),
chances AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS chance
    FROM steps
    WHERE target IS NOT NULL
    GROUP BY source, target
),
shares AS (
    SELECT 0 AS step, source AS category, count_if(target IS NULL) / sum(count_if(target IS NULL)) OVER () AS share
    FROM steps
    GROUP BY source
    UNION ALL
    SELECT step + 1, coalesce(target, category), sum(share * coalesce(chance, 1))
    FROM shares LEFT JOIN chances ON source = category
    WHERE step < 30
    GROUP BY ALL
)
SELECT category, sum(share) FILTER (step = 0) AS current_share,
    coalesce(sum(share) FILTER (step = 30), 0) AS projected_share
FROM shares
GROUP BY category
