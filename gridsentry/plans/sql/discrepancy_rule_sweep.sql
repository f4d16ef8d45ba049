-- Grid of discrepancy rules: thresholds 10/15/20/30, windows 1-4 hours, median/max/mean.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
pulled AS (
    SELECT r.substation_id, r.source_tag, r.ts,
           CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END AS v
    FROM readings r, clock
    WHERE r.ts >= clock.as_of - INTERVAL 4 HOUR
),
slots AS (
    SELECT p.substation_id, s.substation_name, p.ts,
           avg(p.v) FILTER (WHERE p.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(p.v) FILTER (WHERE p.source_tag = 'PSS_METER_RES') AS me
    FROM pulled p JOIN substations s ON p.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL
      AND p.v IS NOT NULL
    GROUP BY p.substation_id, s.substation_name, s.energy_type, s.capacity, p.ts
),
pct AS (
    SELECT substation_id, substation_name, ts,
           CASE WHEN sc + 0.00001 = 0 THEN NULL
                ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS p
    FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
),
anchor AS (SELECT max(ts) AS a FROM pct),
hours AS (SELECT * FROM (VALUES (1), (2), (3), (4)) t(h)),
win AS (
    SELECT substation_id, substation_name, h, p FROM pct, anchor, hours
    WHERE ts >= anchor.a - h * INTERVAL 1 HOUR AND p IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY substation_id, substation_name, h ORDER BY p) AS rn,
           count(*) OVER (PARTITION BY substation_id, substation_name, h) AS n
    FROM win
),
aggs AS (
    SELECT substation_id, substation_name, h, 'median' AS f, avg(p) AS agg
    FROM ranked WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ALL
    UNION ALL
    SELECT substation_id, substation_name, h, 'max', max(p) FROM win GROUP BY ALL
    UNION ALL
    SELECT substation_id, substation_name, h, 'mean', avg(p) FROM win GROUP BY ALL
),
thresholds AS (SELECT * FROM (VALUES (10), (15), (20), (30)) t(th))
SELECT substation_id, substation_name, round_even(agg * 100, 0) / 100 AS diff_pct,
       CAST(th AS INTEGER) AS threshold_pct, CAST(h AS INTEGER) AS last_n_hours, f AS diff_func
FROM aggs, thresholds WHERE agg >= th
