-- Flagged runs of the hourly stuck-value rule that break a run invariant (none expected).
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
pulled AS (
    SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
           round_even(CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END * 100, 0) / 100 AS v,
           s.substation_name, s.energy_type, s.capacity
    FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id, clock
    WHERE r.ts >= clock.as_of - INTERVAL 4 HOUR
),
anchor AS (SELECT max(ts) AS a FROM pulled),
win AS (
    SELECT p.* FROM pulled p, anchor
    WHERE p.ts >= anchor.a - INTERVAL 4 HOUR
      AND NOT (p.energy_type IS NOT DISTINCT FROM 'SOLAR'
               AND (CAST(p.ts AS TIME) <= TIME '06:30:00' OR CAST(p.ts AS TIME) >= TIME '17:45:00'))
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY substation_id, source_tag ORDER BY ts, auto_index) AS seq
    FROM win
),
starts AS (
    SELECT *, CASE WHEN v IS NOT NULL AND lag(v) OVER w IS NOT NULL AND v = lag(v) OVER w THEN 0 ELSE 1 END AS brk
    FROM ordered WINDOW w AS (PARTITION BY substation_id, source_tag ORDER BY seq)
),
grouped AS (
    SELECT *, CAST(sum(brk) OVER (PARTITION BY substation_id, source_tag ORDER BY seq
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rg
    FROM starts
),
runs AS (SELECT *, count(*) OVER (PARTITION BY substation_id, source_tag, rg) AS nr FROM grouped),
flagged AS (SELECT * FROM runs WHERE nr >= 4)
SELECT substation_id, source_tag, rg AS repeat_group, count(*) AS n_rows,
       count(DISTINCT v) AS n_values, count(DISTINCT nr) AS n_lengths
FROM flagged GROUP BY substation_id, source_tag, rg
HAVING count(DISTINCT v) <> 1 OR count(DISTINCT nr) <> 1 OR count(*) <> max(nr) OR count(*) < 4
