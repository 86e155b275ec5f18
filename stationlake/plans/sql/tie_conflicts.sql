-- Readings whose latest ingestion date holds two or more distinct values.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY station_id, observation_date, datatype
                           ORDER BY ingestion_date DESC NULLS FIRST) AS rk
    FROM raw_readings WHERE value IS NOT NULL
)
SELECT station_id, observation_date, datatype, max(ingestion_date) AS latest_ingestion,
       count(DISTINCT value) AS distinct_values, max(value) AS kept_value
FROM ranked WHERE rk = 1
GROUP BY station_id, observation_date, datatype
HAVING count(DISTINCT value) >= 2
