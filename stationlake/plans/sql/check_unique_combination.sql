-- Repeated station-day-datatype combinations in lake silver.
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
)
SELECT station_id, observation_date, datatype, count(*) AS occurrences FROM silver
GROUP BY station_id, observation_date, datatype HAVING count(*) > 1
