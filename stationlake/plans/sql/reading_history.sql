-- Validity periods of every reading's values: silver as it stood on any ingestion day.
WITH versions AS (
    SELECT station_id, observation_date, datatype, ingestion_date, max(value) AS reading_value
    FROM raw_readings
    WHERE value IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM versions
    QUALIFY lag(reading_value) OVER (
        PARTITION BY station_id, observation_date, datatype ORDER BY ingestion_date) IS DISTINCT FROM reading_value
), periods AS (
    SELECT *, lead(ingestion_date) OVER (
        PARTITION BY station_id, observation_date, datatype ORDER BY ingestion_date) - 1 AS valid_to
    FROM changes
)
SELECT station_id, observation_date, datatype, reading_value, ingestion_date AS valid_from, valid_to
FROM periods
WHERE NOT (datatype IN ('TMAX', 'TMIN') AND abs(reading_value) > 700)
