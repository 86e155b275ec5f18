-- Rows loaded more than three days after observation, per station and load day.
SELECT station_id, ingestion_date, count(*) AS late_rows, min(observation_date) AS oldest_observation
FROM raw_readings WHERE ingestion_date - observation_date > 3
GROUP BY station_id, ingestion_date
