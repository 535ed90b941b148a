SELECT product_id,
    CASE WHEN h.tracked IS NULL THEN 'no_open_version'
         WHEN s.tracked IS NULL THEN 'not_staged'
         WHEN s.tracked IS DISTINCT FROM h.tracked THEN 'tracked_differs'
         WHEN s.description IS DISTINCT FROM h.description THEN 'description_stale' END AS finding,
    s.price AS staged_price, h.price AS history_price
FROM (SELECT *, {tracked} AS tracked FROM stg_products WHERE product_id IS NOT NULL) AS s
FULL JOIN (SELECT *, {tracked} AS tracked FROM ({latest_open_versions})) AS h USING (product_id)
WHERE finding IS NOT NULL
