-- Warehouse against lake cleaning of the same landed readings.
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
, flat AS (
    SELECT station_id, CAST(left(json_extract_string(rec, '$.date'), 10) AS DATE) AS observation_date,
           json_extract_string(rec, '$.datatype') AS datatype,
           CAST(json_extract_string(rec, '$.value') AS DECIMAL(38, 9)) AS value, ingestion_date
    FROM recs
), wranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, observation_date, datatype
                                 ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS rn
    FROM flat WHERE value IS NOT NULL
), wh AS (
    SELECT station_id, observation_date, datatype, value AS warehouse_value FROM wranked
    WHERE rn = 1 AND NOT (datatype IN ('TMAX', 'TMIN') AND abs(value) > 700)
), lk AS (
    SELECT station_id, observation_date, datatype, count(*) AS lake_rows,
           count(*) FILTER (WHERE value IS NULL) AS lake_nulls, max(value) AS lake_value
    FROM silver GROUP BY station_id, observation_date, datatype
)
SELECT coalesce(wh.station_id, lk.station_id) AS station_id,
       CASE WHEN wh.station_id IS NOT NULL THEN wh.observation_date ELSE lk.observation_date END AS observation_date,
       CASE WHEN wh.station_id IS NOT NULL THEN wh.datatype ELSE lk.datatype END AS datatype,
       wh.warehouse_value, coalesce(lk.lake_rows, 0) AS lake_rows, coalesce(lk.lake_nulls, 0) AS lake_nulls,
       coalesce(wh.warehouse_value IS NOT NULL AND lk.lake_rows = 1 AND lk.lake_value = wh.warehouse_value, false) AS agree
FROM wh FULL JOIN lk
  ON wh.station_id IS NOT DISTINCT FROM lk.station_id AND wh.observation_date IS NOT DISTINCT FROM lk.observation_date AND wh.datatype IS NOT DISTINCT FROM lk.datatype
