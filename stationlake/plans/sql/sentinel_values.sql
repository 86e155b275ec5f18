-- Missing-value sentinels per station and datatype, in raw and surviving silver.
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
, r AS (
    SELECT station_id, datatype, count(*) AS sentinel_rows FROM raw_readings WHERE value = -9999 GROUP BY ALL
), s AS (
    SELECT station_id, datatype, count(*) AS n FROM silver WHERE reading_value = -9999 GROUP BY ALL
)
SELECT r.station_id, r.datatype, r.sentinel_rows, coalesce(s.n, 0) AS survives_silver
FROM r LEFT JOIN s ON r.station_id = s.station_id AND r.datatype IS NOT DISTINCT FROM s.datatype
