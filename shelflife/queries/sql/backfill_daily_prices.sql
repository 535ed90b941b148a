WITH noons AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(valid_from)::DATE, INTERVAL 1 DAY)) + INTERVAL 12 HOUR AS noon
    FROM product_history
)
SELECT category, noon::DATE AS agg_date, {daily_measures}
FROM noons JOIN product_history ON valid_from <= noon AND coalesce(valid_to, 'infinity') > noon
GROUP BY category, noon
