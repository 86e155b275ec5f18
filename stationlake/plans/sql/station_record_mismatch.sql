-- Objects whose records name another station than their key.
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
, st AS (
    SELECT station_id, ingestion_date,
           CASE WHEN starts_with(s, 'GHCND:') THEN substr(s, 7) ELSE s END AS rs
    FROM (SELECT station_id, ingestion_date, json_extract_string(rec, '$.station') AS s FROM recs)
)
SELECT station_id, ingestion_date, count(*) AS mismatched, list_sort(list_distinct(list(rs))) AS other_stations
FROM st WHERE rs IS NOT NULL AND rs <> station_id
GROUP BY station_id, ingestion_date
