WITH versions AS ({numbered_versions}),
checked AS (
    SELECT v.scd_id,
        unnest([
            if(v.valid_to <= v.valid_from, 'empty_interval', NULL),
            if(v.valid_to IS NULL AND later.n IS NOT NULL, 'extra_open', NULL),
            if(v.valid_to > later.valid_from, 'overlap', NULL),
            if(v.valid_to < later.valid_from, 'gap', NULL),
            if(v.valid_to IS NOT NULL AND later.n IS NULL, 'last_closed', NULL),
            if(earlier.tracked IS NOT DISTINCT FROM v.tracked, 'no_change', NULL)
        ]) AS defect,
        v.product_id, v.valid_from
    FROM versions AS v
    LEFT JOIN versions AS earlier ON earlier.product_id = v.product_id AND earlier.n = v.n - 1
    LEFT JOIN versions AS later ON later.product_id = v.product_id AND later.n = v.n + 1
)
SELECT * FROM checked WHERE defect IS NOT NULL
UNION ALL
SELECT scd_id, 'null_key', product_id, valid_from FROM product_history WHERE product_id IS NULL
