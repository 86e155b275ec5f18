-- Longest run of consecutive days with zero precipitation per station.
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
, dry AS (
    SELECT station_id, observation_date,
           observation_date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY observation_date) AS INTEGER) AS grp
    FROM fact WHERE precipitation_mm = 0 AND observation_date IS NOT NULL
), spells AS (
    SELECT station_id, count(*) AS len, min(observation_date) AS s, max(observation_date) AS e
    FROM dry GROUP BY station_id, grp
)
SELECT station_id, CAST(len AS INTEGER) AS longest_days, s AS start_date, e AS end_date
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY len DESC, s) AS rn FROM spells)
WHERE rn = 1
