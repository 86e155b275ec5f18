-- Configured station-days of 2024-10-01..2024-11-30 with no landed object.
WITH conf AS (SELECT DISTINCT station_id FROM station_list WHERE enabled),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2024-11-30', INTERVAL 1 DAY)) AS DATE) AS d),
expected AS (SELECT station_id, d AS ingestion_date FROM conf, days)
SELECT station_id, ingestion_date,
       'raw/station_id=' || station_id || '/ingestion_date=' || CAST(ingestion_date AS VARCHAR) || '/observations.json' AS object_key
FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM bronze_objects b WHERE b.station_id = e.station_id AND b.ingestion_date = e.ingestion_date)
