-- Feeds delivering timestamps before 2020 (device clock resets).
SELECT substation_id, source_tag, count(*) AS n_rows,
       count(*) FILTER (WHERE ts < TIMESTAMP '2020-01-01') AS n_faulty,
       count(DISTINCT CASE WHEN ts < TIMESTAMP '2020-01-01' THEN ts END) AS n_faulty_times,
       min(auto_index) FILTER (WHERE ts < TIMESTAMP '2020-01-01') AS first_fault_index,
       max(auto_index) FILTER (WHERE ts < TIMESTAMP '2020-01-01') AS last_fault_index
FROM readings GROUP BY substation_id, source_tag
HAVING count(*) FILTER (WHERE ts < TIMESTAMP '2020-01-01') > 0
