-- Readings whose non-null value changed: first and latest versions.
SELECT station_id, observation_date, datatype,
       first(value ORDER BY ingestion_date ASC NULLS LAST, value ASC) AS first_value,
       first(value ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS latest_value,
       first(ingestion_date ORDER BY ingestion_date ASC NULLS LAST, value ASC) AS first_ingested,
       first(ingestion_date ORDER BY ingestion_date DESC NULLS FIRST, value DESC) AS last_ingested,
       count(*) AS versions
FROM raw_readings WHERE value IS NOT NULL
GROUP BY station_id, observation_date, datatype
HAVING count(DISTINCT value) >= 2
