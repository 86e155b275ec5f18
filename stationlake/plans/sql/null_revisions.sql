-- Readings whose latest version is null while an older one has a value.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY station_id, observation_date, datatype
                           ORDER BY ingestion_date DESC NULLS FIRST) AS rk
    FROM raw_readings
), latest AS (
    SELECT station_id, observation_date, datatype, max(ingestion_date) AS null_ingestion,
           count(value) AS valued
    FROM ranked WHERE rk = 1 GROUP BY station_id, observation_date, datatype
), kept AS (
    SELECT station_id, observation_date, datatype,
           first(value ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS kept_value,
           first(ingestion_date ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS kept_ingestion
    FROM raw_readings WHERE value IS NOT NULL GROUP BY station_id, observation_date, datatype
)
SELECT l.station_id, l.observation_date, l.datatype, l.null_ingestion, k.kept_value, k.kept_ingestion
FROM latest l JOIN kept k
  ON l.station_id IS NOT DISTINCT FROM k.station_id AND l.observation_date IS NOT DISTINCT FROM k.observation_date AND l.datatype IS NOT DISTINCT FROM k.datatype
WHERE l.valued = 0
