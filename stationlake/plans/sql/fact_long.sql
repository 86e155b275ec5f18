-- Long lake fact: one row per lake silver row with reading, date and station keys.
WITH ranked_objects AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, ingestion_date ORDER BY written_at DESC, body DESC) AS rn
    FROM bronze_objects
), cur AS (
    SELECT station_id, ingestion_date, written_at, body FROM ranked_objects WHERE rn = 1
), recs AS (
    SELECT station_id, ingestion_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec
    FROM cur
), silver AS (
    SELECT station_id,
           CAST(strptime(json_extract_string(rec, '$.date'), '%Y-%m-%dT%H:%M:%S') AS DATE) AS observation_date,
           json_extract_string(rec, '$.datatype') AS datatype,
           CAST(json_extract_string(rec, '$.value') AS DECIMAL(18, 3)) AS value
    FROM recs
), fact AS (
    SELECT md5(concat_ws('-', coalesce(station_id, '_dbt_utils_surrogate_key_null_'),
                              coalesce(CAST(observation_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
                              coalesce(datatype, '_dbt_utils_surrogate_key_null_'))) AS observation_key,
           CASE WHEN observation_date IS NOT NULL THEN md5(CAST(observation_date AS VARCHAR)) END AS date_key,
           md5(station_id) AS station_key,
           station_id, observation_date, datatype, value
    FROM silver
)
SELECT observation_key, date_key, station_key, datatype, value FROM fact
