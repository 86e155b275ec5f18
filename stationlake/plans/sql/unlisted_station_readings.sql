-- Raw readings from stations absent from the station list.
SELECT station_id, count(*) AS rows, min(observation_date) AS first_date, max(observation_date) AS last_date
FROM raw_readings
WHERE station_id NOT IN (SELECT station_id FROM station_list WHERE station_id IS NOT NULL)
GROUP BY station_id
