-- Daily highs with gaps of one to three days filled by linear interpolation.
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
, known AS (
    SELECT station_id, observation_date, CAST(temp_max_c AS DOUBLE) AS tmax
    FROM fact WHERE observation_date IS NOT NULL AND temp_max_c IS NOT NULL
), nxt AS (
    SELECT *, lead(observation_date) OVER w AS nd, lead(tmax) OVER w AS nt
    FROM known WINDOW w AS (PARTITION BY station_id ORDER BY observation_date)
), steps AS (
    SELECT CAST(s AS INTEGER) AS s FROM range(1, 4) t(s)
)
SELECT station_id, observation_date, tmax, false AS filled FROM known
UNION ALL
SELECT station_id, CAST(observation_date + s AS DATE) AS observation_date,
       tmax + (nt - tmax) * s / (nd - observation_date) AS tmax, true AS filled
FROM nxt, steps
WHERE nd - observation_date BETWEEN 2 AND 4 AND s < nd - observation_date
