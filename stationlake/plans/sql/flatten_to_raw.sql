-- Raw rows from every record of the current objects, stamped with the object's key.
WITH ranked_objects AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, ingestion_date ORDER BY written_at DESC, body DESC) AS rn
    FROM bronze_objects
), cur AS (
    SELECT station_id, ingestion_date, written_at, body FROM ranked_objects WHERE rn = 1
), recs AS (
    SELECT station_id, ingestion_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS rec
    FROM cur
)
SELECT station_id,
       CAST(left(json_extract_string(rec, '$.date'), 10) AS DATE) AS observation_date,
       json_extract_string(rec, '$.datatype') AS datatype,
       CAST(json_extract_string(rec, '$.value') AS DECIMAL(38, 9)) AS value,
       ingestion_date
FROM recs
