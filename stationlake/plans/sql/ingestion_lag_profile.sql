-- Raw rows per datatype and lag bucket between observation and ingestion.
WITH l AS (SELECT datatype, ingestion_date - observation_date AS lag FROM raw_readings)
SELECT datatype,
       CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
            WHEN lag = 2 THEN '2' WHEN lag = 3 THEN '3' WHEN lag <= 7 THEN '4-7' WHEN lag <= 30 THEN '8-30'
            ELSE '31+' END AS lag_bucket,
       count(*) AS rows
FROM l GROUP BY 1, 2
