-- Current object per landed key: latest write, ties to the greatest body; versions are distinct writes.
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
, versions AS (
    SELECT station_id, ingestion_date, count(*) AS versions
    FROM (SELECT DISTINCT station_id, ingestion_date, written_at, body FROM bronze_objects)
    GROUP BY station_id, ingestion_date
)
SELECT c.station_id, c.ingestion_date,
       'raw/station_id=' || c.station_id || '/ingestion_date=' || CAST(c.ingestion_date AS VARCHAR) || '/observations.json' AS object_key,
       c.written_at, c.body, v.versions
FROM cur c JOIN versions v USING (station_id, ingestion_date)
