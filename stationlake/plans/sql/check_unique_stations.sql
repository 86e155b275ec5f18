-- Station ids listed more than once.
SELECT station_id, count(*) AS occurrences FROM station_list
WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
