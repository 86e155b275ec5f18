-- Raw rows a load would write per current object, plus a total row.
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
           CAST(coalesce(CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END, 0) AS BIGINT) AS rows
    FROM cur
)
SELECT station_id, ingestion_date, rows FROM b
UNION ALL
SELECT NULL, NULL, coalesce(sum(rows), 0) FROM b
