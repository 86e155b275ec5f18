-- Exact repeated raw rows with their copy counts.
SELECT station_id, observation_date, datatype, value, ingestion_date, count(*) AS copies
FROM raw_readings
GROUP BY station_id, observation_date, datatype, value, ingestion_date
HAVING count(*) > 1
