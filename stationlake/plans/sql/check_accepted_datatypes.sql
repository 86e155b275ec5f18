-- Silver datatypes outside the accepted list, with reading counts.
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
SELECT datatype, count(*) AS readings FROM silver
WHERE datatype IS NOT NULL AND datatype NOT IN ('TMAX', 'TMIN', 'PRCP', 'SNOW')
GROUP BY datatype
