-- Stations with paired slots where the meter reads 0 while SCADA reports at least 0.5 MW.
WITH slots AS (
    SELECT substation_id, ts,
           avg(v) FILTER (WHERE source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(v) FILTER (WHERE source_tag = 'PSS_METER_RES') AS me
    FROM (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings)
    WHERE v IS NOT NULL AND source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES')
    GROUP BY substation_id, ts
),
paired AS (SELECT * FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL)
SELECT p.substation_id, m.substation_name, count(*) AS n_paired,
       count(*) FILTER (WHERE me = 0 AND sc >= 0.5) AS n_meter_zero,
       count(*) FILTER (WHERE me = 0 AND sc >= 0.5) / count(*) AS zero_share,
       min(ts) FILTER (WHERE me = 0 AND sc >= 0.5) AS first_ts,
       max(ts) FILTER (WHERE me = 0 AND sc >= 0.5) AS last_ts
FROM paired p LEFT JOIN substations m ON p.substation_id = m.substation_id
GROUP BY p.substation_id, m.substation_name
HAVING count(*) FILTER (WHERE me = 0 AND sc >= 0.5) > 0
