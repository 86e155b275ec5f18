-- Latest clean observation and latest load per configured station.
WITH typed AS (
    SELECT station_id, observation_date, datatype,
           CAST(value AS DECIMAL(38, 9)) AS reading_value, ingestion_date
    FROM raw_readings
    WHERE value IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, observation_date, datatype
        ORDER BY ingestion_date DESC NULLS FIRST, reading_value DESC) AS rn
    FROM typed
), silver AS (
    SELECT station_id, observation_date, datatype, reading_value, ingestion_date
    FROM ranked
    WHERE rn = 1 AND NOT (datatype IN ('TMAX', 'TMIN') AND abs(reading_value) > 700)
)
, conf AS (SELECT DISTINCT station_id FROM station_list WHERE enabled)
, obs AS (SELECT station_id, max(observation_date) AS last_observation FROM silver GROUP BY station_id)
, ing AS (SELECT station_id, max(ingestion_date) AS last_ingestion FROM raw_readings GROUP BY station_id)
SELECT c.station_id, o.last_observation, i.last_ingestion,
       CAST(DATE '2024-12-31' - o.last_observation AS INTEGER) AS days_behind
FROM conf c LEFT JOIN obs o ON o.station_id = c.station_id LEFT JOIN ing i ON i.station_id = c.station_id
