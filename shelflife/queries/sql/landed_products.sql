-- What ingest_raw lands, without the time of the run.
SELECT dt, id, title, price, category, description, rating_rate, rating_count, image
FROM (SELECT {lenient_numbers} FROM ({payload_objects}) WHERE is_latest)
