SELECT DISTINCT dt, id, seen.price, staged.price AS staged_price, staged.category,
    CASE WHEN seen.price < 0.8::DOUBLE * staged.price THEN 'drop'
         WHEN seen.price > 1.25::DOUBLE * staged.price THEN 'rise' END AS direction
FROM raw_products AS seen JOIN stg_products AS staged ON product_id = id
WHERE staged.price > 0 AND direction IS NOT NULL
