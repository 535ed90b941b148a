WITH RECURSIVE listings AS (SELECT DISTINCT id, title, image FROM raw_products WHERE id IS NOT NULL),
links AS (
    SELECT a.id, b.id AS other FROM listings AS a JOIN listings AS b USING (title) WHERE title <> ''
    UNION ALL
    SELECT a.id, b.id FROM listings AS a JOIN listings AS b USING (image) WHERE image <> ''
),
reachable AS (
    SELECT id, id AS other FROM listings
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other
)
SELECT id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size FROM reachable GROUP BY id
