-- Landed record counts against loaded raw rows per partition.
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
, b AS (
    SELECT station_id, ingestion_date,
           CAST(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END, 0) AS BIGINT) AS bronze_records
    FROM cur
), r AS (
    SELECT station_id, ingestion_date, count(*) AS raw_rows FROM raw_readings
    WHERE ingestion_date IS NOT NULL GROUP BY station_id, ingestion_date
)
SELECT coalesce(b.station_id, r.station_id) AS station_id, coalesce(b.ingestion_date, r.ingestion_date) AS ingestion_date,
       b.bronze_records, r.raw_rows, coalesce(b.bronze_records = r.raw_rows, false) AS in_sync
FROM b FULL JOIN r ON b.station_id = r.station_id AND b.ingestion_date = r.ingestion_date
