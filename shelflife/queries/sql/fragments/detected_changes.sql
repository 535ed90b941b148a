SELECT product_id,
    CASE WHEN scd_id IS NULL THEN 'new' WHEN staged IS DISTINCT FROM stored THEN 'changed' ELSE 'unchanged' END
        AS change_type,
    scd_id AS open_scd_id
FROM (SELECT product_id, {tracked} AS staged FROM stg_products WHERE product_id IS NOT NULL)
LEFT JOIN (SELECT product_id, scd_id, {tracked} AS stored FROM ({latest_open_versions})) USING (product_id)
