-- Landed keys with two or more distinct writes.
WITH d AS (SELECT DISTINCT station_id, ingestion_date, written_at, body FROM bronze_objects)
SELECT station_id, ingestion_date, count(*) AS versions, min(written_at) AS first_written,
       max(written_at) AS last_written, count(DISTINCT body) AS distinct_bodies,
       CAST(CAST(min(written_at) AS DATE) - ingestion_date AS INTEGER) AS write_delay_days
FROM d GROUP BY station_id, ingestion_date HAVING count(*) >= 2
