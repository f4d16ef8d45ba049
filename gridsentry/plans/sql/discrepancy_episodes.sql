-- Consecutive hourly discrepancy alerts of a station merged into episodes.
WITH bounds AS (SELECT date_trunc('hour', max(ts)) AS e FROM readings),
runs AS (SELECT unnest(generate_series(e - INTERVAL 167 HOUR, e, INTERVAL 1 HOUR)) AS run_at FROM bounds),
slots AS (
    SELECT r.substation_id, s.substation_name, r.ts,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(r.v) FILTER (WHERE r.source_tag = 'PSS_METER_RES') AS me
    FROM (SELECT *, CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v FROM readings) r
    JOIN substations s ON r.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL AND r.v IS NOT NULL
    GROUP BY r.substation_id, s.substation_name, s.capacity, r.ts
),
pct AS (
    SELECT substation_id, substation_name, ts,
           CASE WHEN sc + 0.00001 = 0 THEN NULL
                ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS p
    FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
),
per_run AS (
    SELECT runs.run_at, pct.* FROM runs JOIN pct
      ON pct.ts >= runs.run_at - INTERVAL 4 HOUR AND pct.ts <= runs.run_at
),
anchor AS (SELECT run_at, max(ts) AS a FROM per_run GROUP BY run_at),
win AS (
    SELECT p.run_at, p.substation_id, p.substation_name, p.p FROM per_run p JOIN anchor x ON p.run_at = x.run_at
    WHERE p.ts >= x.a - INTERVAL 3 HOUR AND p.p IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_at, substation_id, substation_name ORDER BY p) AS rn,
           count(*) OVER (PARTITION BY run_at, substation_id, substation_name) AS n
    FROM win
),
med AS (
    SELECT run_at, substation_id, substation_name, avg(p) AS agg FROM ranked
    WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY run_at, substation_id, substation_name
),
alerts AS (
    SELECT run_at, substation_id, substation_name, round_even(agg * 100, 0) / 100 AS diff_pct
    FROM med WHERE agg >= 15
),
islands AS (
    SELECT *, date_diff('hour', TIMESTAMP '1970-01-01', run_at)
              - row_number() OVER (PARTITION BY substation_id, substation_name ORDER BY run_at) AS isl
    FROM alerts
)
SELECT substation_id, substation_name, min(run_at) AS first_run, max(run_at) AS last_run,
       count(*) AS n_runs, max(diff_pct) AS max_diff_pct
FROM islands GROUP BY substation_id, substation_name, isl
