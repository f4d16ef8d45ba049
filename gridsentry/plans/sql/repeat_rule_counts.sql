-- Number of stuck runs and feeds each rule of the sweep finds.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
pulled AS (
    SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
           round_even(CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END * 100, 0) / 100 AS v,
           s.energy_type
    FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id, clock
    WHERE r.ts >= clock.as_of - INTERVAL 6 HOUR
),
anchor AS (SELECT max(ts) AS a FROM pulled),
rules AS (
    SELECT h, n FROM (VALUES (2), (3), (4), (6)) hh(h), (VALUES (3), (4), (6), (8)) nn(n) WHERE n <= h
),
windows AS (SELECT DISTINCT h FROM rules),
win AS (
    SELECT w.h, p.* FROM pulled p, anchor, windows w
    WHERE p.ts >= anchor.a - w.h * INTERVAL 1 HOUR
      AND NOT (p.energy_type IS NOT DISTINCT FROM 'SOLAR'
               AND (CAST(p.ts AS TIME) <= TIME '06:30:00' OR CAST(p.ts AS TIME) >= TIME '17:45:00'))
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY h, substation_id, source_tag ORDER BY ts, auto_index) AS seq FROM win
),
starts AS (
    SELECT *, CASE WHEN v IS NOT NULL AND lag(v) OVER w IS NOT NULL AND v = lag(v) OVER w THEN 0 ELSE 1 END AS brk
    FROM ordered WINDOW w AS (PARTITION BY h, substation_id, source_tag ORDER BY seq)
),
grouped AS (
    SELECT *, CAST(sum(brk) OVER (PARTITION BY h, substation_id, source_tag ORDER BY seq
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rg
    FROM starts
),
runs AS (
    SELECT h, substation_id, source_tag, rg, min(ts) AS first_ts, max(ts) AS last_ts, max(v) AS value,
           count(*) AS num_repeats
    FROM grouped GROUP BY h, substation_id, source_tag, rg
),
sweep AS (
    SELECT r.h, rules.n, r.substation_id, r.source_tag, r.rg
    FROM runs r JOIN rules ON r.h = rules.h WHERE r.num_repeats >= rules.n
)
SELECT CAST(rules.h AS INTEGER) AS last_hours, CAST(rules.n AS INTEGER) AS min_repeats,
       count(DISTINCT (s.substation_id, s.source_tag, s.rg)) AS num_alerts,
       count(DISTINCT (s.substation_id, s.source_tag)) AS num_series
FROM rules LEFT JOIN sweep s ON s.h = rules.h AND s.n = rules.n GROUP BY rules.h, rules.n
