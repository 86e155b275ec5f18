-- Latest ingested version per reading before any cleaning, with its version count.
WITH ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY station_id, observation_date, datatype
               ORDER BY ingestion_date DESC NULLS FIRST, value DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY station_id, observation_date, datatype) AS versions
    FROM raw_readings
)
SELECT station_id, observation_date, datatype, value, ingestion_date, versions
FROM ranked WHERE rn = 1
