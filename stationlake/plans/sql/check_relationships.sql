-- Wide-fact keys without a parent in their dimension.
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
, dim_station AS (SELECT DISTINCT md5(station_id) AS station_key FROM silver)
, dim_date AS (
    SELECT md5(CAST(CAST(unnest(generate_series(min(observation_date), max(observation_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS VARCHAR)) AS date_key
    FROM silver)
SELECT observation_key, 'station_key' AS key_column, station_key AS key_value FROM fact
WHERE station_key IS NOT NULL AND station_key NOT IN (SELECT station_key FROM dim_station)
UNION ALL
SELECT observation_key, 'date_key', date_key FROM fact
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
