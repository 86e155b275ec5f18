-- Wide fact in one unit: values of stations that report tenths are divided by ten.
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
), stations AS (
    SELECT station_id, count(*) FILTER (datatype IN ('TMAX', 'TMIN') AND abs(reading_value) > 60) * 2
               > count(*) FILTER (datatype IN ('TMAX', 'TMIN')) AS in_tenths
    FROM silver
    GROUP BY station_id
), converted AS (
    SELECT station_id, observation_date, datatype, in_tenths,
           CASE WHEN in_tenths AND datatype <> 'SNOW' AND reading_value <> -9999
                THEN CAST(reading_value AS DOUBLE) / 10 ELSE CAST(reading_value AS DOUBLE) END AS reading
    FROM silver JOIN stations USING (station_id)
)
SELECT station_id, observation_date, in_tenths,
       max(reading) FILTER (datatype = 'TMAX') AS temp_max_c,
       max(reading) FILTER (datatype = 'TMIN') AS temp_min_c,
       max(reading) FILTER (datatype = 'PRCP') AS precipitation_mm,
       max(reading) FILTER (datatype = 'SNOW') AS snowfall_mm
FROM converted
GROUP BY station_id, observation_date, in_tenths
