-- Readings the temperature bound removes from silver.
WITH g AS (
    SELECT station_id, observation_date, datatype,
           first(value ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS dropped_value,
           first(ingestion_date ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS ingestion_date,
           bool_or(abs(value) <= 700) AS had_valid_older
    FROM raw_readings WHERE value IS NOT NULL
    GROUP BY station_id, observation_date, datatype
)
SELECT * FROM g WHERE datatype IN ('TMAX', 'TMIN') AND abs(dropped_value) > 700
