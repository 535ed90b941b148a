WITH RECURSIVE nodes AS (
    SELECT dt, []::VARCHAR[] AS path, object AS node FROM ({payload_objects})
    UNION ALL
    SELECT dt, list_append(path, member.key), member.value
    FROM (
        SELECT dt, path, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes
        WHERE json_type(node) = 'OBJECT'
    )
),
leaves AS (
    SELECT dt, array_to_string(path, '.') AS field_path,
        CASE coalesce(json_type(node), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type
    FROM nodes
    WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
)
SELECT dt, field_path, json_type, count(*) AS occurrences, min(dt) OVER (PARTITION BY field_path, json_type) AS first_dt
FROM leaves
GROUP BY dt, field_path, json_type
