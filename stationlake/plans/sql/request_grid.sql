-- Every station-day request of the run calendar.
WITH conf AS (SELECT DISTINCT station_id FROM station_list WHERE enabled),
runs AS (
    SELECT run_date AS d FROM run_calendar WHERE mode <> 'backfill' AND run_date IS NOT NULL
    UNION
    SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE)
    FROM run_calendar WHERE mode = 'backfill' AND start_date <= end_date
),
grid AS (
    SELECT DISTINCT station_id, d AS requested_on, CAST(d - CAST(o AS INTEGER) AS DATE) AS target_date
    FROM conf, runs, range(0, 4) t(o)
)
SELECT * FROM grid
