-- One row per object in a usable response, its product fields still as text.
SELECT *,
    object ->> 'id' AS id, object ->> 'title' AS title, object ->> 'price' AS price, object ->> 'category' AS category,
    object ->> 'description' AS description, object ->> 'image' AS image,
    object ->> '$.rating.rate' AS rating_rate, object ->> '$.rating.count' AS rating_count
FROM (
    SELECT * EXCLUDE (elements), unnest(elements) AS object, generate_subscripts(elements, 1) - 1 AS element_no
    FROM (
        SELECT response_id, dt, fetched_at, json_extract(body, '$[*]') AS elements,
            row_number() OVER (PARTITION BY dt, url ORDER BY fetched_at DESC, response_id DESC) = 1 AS is_latest
        FROM ({usable_responses})
    )
)
WHERE json_type(object) = 'OBJECT'
