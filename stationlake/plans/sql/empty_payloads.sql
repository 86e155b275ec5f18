-- Current objects yielding no records, with the reason.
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
SELECT station_id, ingestion_date,
       CASE WHEN json_extract(body, '$.results') IS NULL THEN 'missing'
            WHEN json_type(body, '$.results') = 'NULL' THEN 'null'
            ELSE 'empty' END AS reason
FROM cur
WHERE json_extract(body, '$.results') IS NULL OR json_type(body, '$.results') = 'NULL'
   OR json_array_length(body, '$.results') = 0
