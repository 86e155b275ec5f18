-- Null counts in the raw table's required columns.
SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS failures FROM raw_readings
    UNION ALL SELECT 'observation_date', count(*) FILTER (WHERE observation_date IS NULL) FROM raw_readings
    UNION ALL SELECT 'ingestion_date', count(*) FILTER (WHERE ingestion_date IS NULL) FROM raw_readings)
