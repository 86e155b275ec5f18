-- Lake calendar from the earliest to one day past the latest record date, unpadded names.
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
, days AS (
    SELECT CAST(unnest(generate_series(min(observation_date), max(observation_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM silver
)
SELECT md5(CAST(date_day AS VARCHAR)) AS date_key, date_day,
       CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       dayname(date_day) AS day_name, monthname(date_day) AS month_name
FROM days WHERE date_day IS NOT NULL
