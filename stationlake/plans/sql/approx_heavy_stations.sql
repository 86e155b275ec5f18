-- Stations holding at least 1.5% of all raw rows, with exact counts.
WITH per AS (SELECT station_id, count(*) AS rows_est FROM raw_readings GROUP BY station_id)
SELECT station_id, rows_est FROM per WHERE rows_est >= 0.015 * (SELECT sum(rows_est) FROM per)
