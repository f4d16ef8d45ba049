-- Per solar station: statistics of its percent difference over all paired slots.
WITH slots AS (
    SELECT r.substation_id, s.substation_name, s.capacity, r.ts,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_METER_RES') AS me
    FROM (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings) r
    JOIN substations s ON r.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL AND r.v IS NOT NULL
    GROUP BY r.substation_id, s.substation_name, s.capacity, r.ts
),
pct AS (
    SELECT substation_id, substation_name, capacity, ts, sc AS pss_scada_clt, me AS pss_meter_res,
       abs(sc - me) AS imdas_scada_diff,
       CASE WHEN sc + 0.00001 = 0 THEN NULL
            ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS imdas_scada_diff_pct
    FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
),
ranked AS (
    SELECT substation_id, substation_name, imdas_scada_diff_pct AS p,
           row_number() OVER (PARTITION BY substation_id, substation_name ORDER BY imdas_scada_diff_pct) AS rn,
           count(*) OVER (PARTITION BY substation_id, substation_name) AS n
    FROM pct WHERE imdas_scada_diff_pct IS NOT NULL
),
med AS (
    SELECT substation_id, substation_name, avg(p) AS median_pct FROM ranked
    WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY substation_id, substation_name
),
stats AS (
    SELECT substation_id, substation_name, count(*) AS n_slots, count(imdas_scada_diff_pct) AS n_scored,
           max(imdas_scada_diff_pct) AS max_pct, min(imdas_scada_diff_pct) AS min_pct,
           avg(imdas_scada_diff_pct) AS mean_pct
    FROM pct GROUP BY substation_id, substation_name
)
SELECT s.substation_id, s.substation_name, s.n_slots, s.n_scored, m.median_pct, s.max_pct, s.min_pct, s.mean_pct
FROM stats s LEFT JOIN med m ON s.substation_id = m.substation_id AND s.substation_name = m.substation_name
