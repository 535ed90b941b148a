SELECT response_id, element_no, 'products/dt=' || dt AS partition_key, id, title, price, category, rating_rate,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at
FROM (SELECT {lenient_numbers} FROM ({payload_objects}))
