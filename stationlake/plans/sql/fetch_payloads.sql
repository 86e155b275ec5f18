-- Calendar requests resolved against the recorded answers, three attempts each.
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
),
ok AS (
    SELECT station_id, requested_on, target_date, min(attempt) AS first_ok
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 3 AND status = 200 AND body IS NOT NULL AND json_valid(body)
    GROUP BY station_id, requested_on, target_date
),
fetched AS (
    SELECT g.station_id, g.requested_on, g.target_date,
           CAST(coalesce(ok.first_ok, 3) AS INTEGER) AS attempts,
           CASE WHEN ok.first_ok IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
           (SELECT any_value(a.body) FROM api_responses a
            WHERE a.station_id = g.station_id AND a.requested_on = g.requested_on
              AND a.target_date = g.target_date AND a.attempt = ok.first_ok) AS body
    FROM grid g LEFT JOIN ok USING (station_id, requested_on, target_date)
),
resolved AS (
    SELECT *, CASE WHEN outcome = 'ok' THEN CAST(coalesce(
              CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_array_length(body, '$.results') END, 0) AS INTEGER) END AS record_count
    FROM fetched
)
SELECT * FROM resolved
