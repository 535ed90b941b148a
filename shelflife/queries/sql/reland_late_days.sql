SELECT dt,
    count(*) FILTER (NOT is_late) AS first_rows, bool_or(is_late) AS relanded,
    count(*) AS stored_rows, count(DISTINCT id) AS distinct_ids
FROM (SELECT *, ingested_at::DATE > dt AS is_late FROM raw_products)
GROUP BY dt
