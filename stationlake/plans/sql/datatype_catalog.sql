-- Volume, stations, date range and null share per reading code.
SELECT datatype, count(*) AS rows, count(DISTINCT station_id) AS stations,
       min(observation_date) AS first_date, max(observation_date) AS last_date,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(datatype IN ('TMAX', 'TMIN', 'PRCP', 'SNOW'), false) AS accepted
FROM raw_readings GROUP BY datatype
