-- Current objects holding at least 1000 records, with their date span.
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
SELECT station_id, ingestion_date, count(*) AS records,
       min(CAST(left(json_extract_string(rec, '$.date'), 10) AS DATE)) AS first_record_date,
       max(CAST(left(json_extract_string(rec, '$.date'), 10) AS DATE)) AS last_record_date
FROM recs GROUP BY station_id, ingestion_date HAVING count(*) >= 1000
