-- Warehouse calendar from the earliest to one day past the latest silver date, padded names.
WITH typed AS (
    SELECT station_id, observation_date, datatype,
           CAST(value AS DECIMAL(38, 9)) AS reading_value, ingestion_date
    FROM raw_readings
    WHERE value IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, observation_date, datatype
        ORDER BY ingestion_date DESC NULLS FIRST, reading_value DESC) AS rn
    FROM typed
), silver AS (
    SELECT station_id, observation_date, datatype, reading_value, ingestion_date
    FROM ranked
    WHERE rn = 1 AND NOT (datatype IN ('TMAX', 'TMIN') AND abs(reading_value) > 700)
)
, days AS (
    SELECT CAST(unnest(generate_series(min(observation_date), max(observation_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day
    FROM silver
)
SELECT md5(CAST(date_day AS VARCHAR)) AS date_key, date_day,
       CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       rpad(dayname(date_day), 9, ' ') AS day_name, rpad(monthname(date_day), 9, ' ') AS month_name
FROM days WHERE date_day IS NOT NULL
