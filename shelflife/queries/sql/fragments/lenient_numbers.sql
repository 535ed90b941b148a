* REPLACE (
    CASE WHEN id SIMILAR TO {decimal_pattern} THEN TRY_CAST(trunc(TRY_CAST(id AS DOUBLE)) AS BIGINT) END AS id,
    CASE WHEN price SIMILAR TO {decimal_pattern} AND isfinite(TRY_CAST(price AS DOUBLE))
        THEN TRY_CAST(price AS DOUBLE) END AS price,
    CASE WHEN rating_rate SIMILAR TO {decimal_pattern} AND isfinite(TRY_CAST(rating_rate AS DOUBLE))
        THEN TRY_CAST(rating_rate AS DOUBLE) END AS rating_rate,
    CASE WHEN rating_count SIMILAR TO {decimal_pattern}
        THEN TRY_CAST(trunc(TRY_CAST(rating_count AS DOUBLE)) AS BIGINT) END AS rating_count
)
