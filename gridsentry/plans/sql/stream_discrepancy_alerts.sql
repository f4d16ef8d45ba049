-- Median percent per 195-minute window starting every hour over 15-minute slots.
WITH slots AS (
    SELECT r.substation_id, s.substation_name, time_bucket(INTERVAL 15 MINUTE, r.ts) AS slot,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_METER_RES') AS me
    FROM (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings) r
    JOIN substations s ON r.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL
      AND r.v IS NOT NULL AND r.source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES')
    GROUP BY r.substation_id, s.substation_name, time_bucket(INTERVAL 15 MINUTE, r.ts)
),
pct AS (
    SELECT substation_id, substation_name, slot,
           CASE WHEN sc + 0.00001 = 0 THEN NULL
                ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS p
    FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
),
windows AS (
    SELECT p.*, date_trunc('hour', p.slot) - k.k * INTERVAL 1 HOUR AS window_start
    FROM pct p, (VALUES (0), (1), (2), (3)) k(k)
),
inside AS (
    SELECT * FROM windows
    WHERE slot >= window_start AND slot < window_start + INTERVAL 195 MINUTE AND p IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start, substation_id, substation_name ORDER BY p) AS rn,
           count(*) OVER (PARTITION BY window_start, substation_id, substation_name) AS n
    FROM inside
),
med AS (
    SELECT window_start, substation_id, substation_name, avg(p) AS agg FROM ranked
    WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY window_start, substation_id, substation_name
)
SELECT window_start, window_start + INTERVAL 195 MINUTE AS window_end, substation_id, substation_name,
       round_even(agg * 100, 0) / 100 AS diff_pct
FROM med WHERE agg >= 15
