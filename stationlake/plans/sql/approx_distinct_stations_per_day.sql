-- Distinct reporting stations per observation day (exact).
SELECT observation_date, count(DISTINCT station_id) AS stations_est
FROM raw_readings WHERE observation_date IS NOT NULL
GROUP BY observation_date
