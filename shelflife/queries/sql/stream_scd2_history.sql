SELECT * REPLACE (valid_from::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to) FROM ({feed_versions})
