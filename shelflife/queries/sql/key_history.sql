SELECT product_id, n AS version_no, scd_id, price, valid_from, valid_to FROM ({numbered_versions}) WHERE product_id = 1
