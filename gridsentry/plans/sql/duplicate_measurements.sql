-- Measurements delivered under more than one index, and whether the values disagree.
WITH r AS (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings)
SELECT substation_id, source_tag, ts, count(DISTINCT auto_index) AS n_indexes, count(*) AS n_rows,
       count(DISTINCT v) AS n_values, min(v) AS min_value, max(v) AS max_value,
       count(DISTINCT v) > 1 AS conflicting
FROM r GROUP BY substation_id, source_tag, ts HAVING count(DISTINCT auto_index) > 1
