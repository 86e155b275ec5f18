-- Mean and widest daily spread between high and low per station and month.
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
), fact AS (
    SELECT md5(concat_ws('-', coalesce(CAST(station_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              coalesce(CAST(observation_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS observation_key,
           md5(coalesce(CAST(station_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS station_key,
           CASE WHEN observation_date IS NOT NULL THEN md5(CAST(observation_date AS VARCHAR)) END AS date_key,
           station_id, observation_date,
           max(CASE WHEN datatype = 'TMAX' THEN reading_value END) AS temp_max_c,
           max(CASE WHEN datatype = 'TMIN' THEN reading_value END) AS temp_min_c,
           max(CASE WHEN datatype = 'PRCP' THEN reading_value END) AS precipitation_mm,
           max(CASE WHEN datatype = 'SNOW' THEN reading_value END) AS snowfall_mm
    FROM silver
    GROUP BY station_id, observation_date
)
SELECT station_id, CAST(year(observation_date) AS INTEGER) AS year, CAST(month(observation_date) AS INTEGER) AS month,
       CAST(avg(temp_max_c - temp_min_c) AS DOUBLE) AS avg_range,
       CAST(max(temp_max_c - temp_min_c) AS DOUBLE) AS max_range,
       count(*) AS days_used
FROM fact WHERE observation_date IS NOT NULL AND temp_max_c IS NOT NULL AND temp_min_c IS NOT NULL
GROUP BY 1, 2, 3
