-- Highest high and lowest low per station and year, with their earliest days.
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
, y AS (
    SELECT *, CAST(year(observation_date) AS INTEGER) AS year FROM fact
    WHERE observation_date IS NOT NULL AND (temp_max_c IS NOT NULL OR temp_min_c IS NOT NULL)
), hot AS (
    SELECT station_id, year, temp_max_c AS max_tmax, observation_date AS max_tmax_date FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY temp_max_c DESC, observation_date) AS rn
        FROM y WHERE temp_max_c IS NOT NULL) WHERE rn = 1
), cold AS (
    SELECT station_id, year, temp_min_c AS min_tmin, observation_date AS min_tmin_date FROM (
        SELECT *, row_number() OVER (PARTITION BY station_id, year ORDER BY temp_min_c, observation_date) AS rn
        FROM y WHERE temp_min_c IS NOT NULL) WHERE rn = 1
)
SELECT k.station_id, k.year, hot.max_tmax, hot.max_tmax_date, cold.min_tmin, cold.min_tmin_date
FROM (SELECT DISTINCT station_id, year FROM y) k
LEFT JOIN hot ON hot.station_id = k.station_id AND hot.year = k.year
LEFT JOIN cold ON cold.station_id = k.station_id AND cold.year = k.year
