-- Station ids present in only one of readings and the master.
WITH seen AS (SELECT substation_id, count(*) AS n_rows, max(ts) AS last_ts FROM readings GROUP BY substation_id),
master AS (SELECT DISTINCT substation_id FROM substations)
SELECT coalesce(s.substation_id, m.substation_id) AS substation_id,
       s.substation_id IS NOT NULL AS in_readings, m.substation_id IS NOT NULL AS in_master,
       coalesce(s.n_rows, 0) AS n_rows, s.last_ts
FROM seen s FULL OUTER JOIN master m ON s.substation_id = m.substation_id
WHERE s.substation_id IS NULL OR m.substation_id IS NULL
