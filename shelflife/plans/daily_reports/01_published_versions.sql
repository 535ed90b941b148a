-- What each day's run has left in the serving history, per category.
CREATE TABLE IF NOT EXISTS IDENTIFIER(:target || '.published_versions') (
    category STRING,
    versions BIGINT,
    open_versions BIGINT,
    products BIGINT,
    run_date DATE
) USING parquet PARTITIONED BY (run_date) LOCATION 'published_versions';

INSERT OVERWRITE IDENTIFIER(:target || '.published_versions') PARTITION (run_date = :run_date)
SELECT category, count(*), count_if(valid_to IS NULL), count(DISTINCT product_id)
FROM IDENTIFIER(:history)
GROUP BY category;

-- A catalog that does not outlive its process has to find the earlier days again.
ALTER TABLE IDENTIFIER(:target || '.published_versions') RECOVER PARTITIONS;
