-- Per feed: counts, distinct indexes and timestamps, missing values, span, range, zeros.
WITH r AS (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings)
SELECT substation_id, source_tag, count(*) AS n_rows, count(DISTINCT auto_index) AS n_indexes,
       count(DISTINCT ts) AS n_slots, count(*) FILTER (WHERE v IS NULL) AS n_missing,
       min(ts) AS first_ts, max(ts) AS last_ts, min(v) AS min_value, max(v) AS max_value,
       count(*) FILTER (WHERE v = 0) AS n_zero
FROM r GROUP BY substation_id, source_tag
