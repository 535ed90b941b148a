SELECT md5(product_id || '|' || valid_from || ' 00:00:00') AS scd_id,
    * REPLACE (valid_from::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to)
FROM ({feed_versions})
