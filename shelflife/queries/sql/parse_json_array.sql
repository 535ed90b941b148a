SELECT response_id, element_no, id, title, price, category, description, image, rating_rate, rating_count,
    TRY_CAST(object -> 'tags' AS VARCHAR[]) AS tags,
    TRY_CAST(object ->> '$.shipping.weight_kg' AS DOUBLE) AS shipping_weight_kg,
    TRY_CAST(object ->> '$.shipping.box.length_cm' AS BIGINT) AS shipping_box_length_cm,
    TRY_CAST(object ->> '$.shipping.box.width_cm' AS BIGINT) AS shipping_box_width_cm
FROM (SELECT {lenient_numbers} FROM ({payload_objects}))
