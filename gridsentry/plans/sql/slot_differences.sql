-- Every paired solar slot over the whole history with its difference and percent.
WITH slots AS (
    SELECT r.substation_id, s.substation_name, s.capacity, r.ts,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_METER_RES') AS me
    FROM (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings) r
    JOIN substations s ON r.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL AND r.v IS NOT NULL
    GROUP BY r.substation_id, s.substation_name, s.capacity, r.ts
)
SELECT substation_id, substation_name, capacity, ts, sc AS pss_scada_clt, me AS pss_meter_res,
       abs(sc - me) AS imdas_scada_diff,
       CASE WHEN sc + 0.00001 = 0 THEN NULL
            ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS imdas_scada_diff_pct
FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
