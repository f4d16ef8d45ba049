-- The hourly stuck-value rule rerun at each of the 168 whole hours up to the newest reading.
WITH bounds AS (SELECT date_trunc('hour', max(ts)) AS e FROM readings),
runs_at AS (SELECT unnest(generate_series(e - INTERVAL 167 HOUR, e, INTERVAL 1 HOUR)) AS run_at FROM bounds),
enriched AS (
    SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
           round_even(CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END * 100, 0) / 100 AS v,
           s.substation_name, s.energy_type, s.capacity
    FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id
),
pulled AS (
    SELECT x.run_at, e.* FROM runs_at x JOIN enriched e
      ON e.ts >= x.run_at - INTERVAL 4 HOUR AND e.ts <= x.run_at
),
anchor AS (SELECT run_at, max(ts) AS a FROM pulled GROUP BY run_at),
win AS (
    SELECT p.* FROM pulled p JOIN anchor x ON p.run_at = x.run_at
    WHERE p.ts >= x.a - INTERVAL 4 HOUR
      AND NOT (p.energy_type IS NOT DISTINCT FROM 'SOLAR'
               AND (CAST(p.ts AS TIME) <= TIME '06:30:00' OR CAST(p.ts AS TIME) >= TIME '17:45:00'))
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY run_at, substation_id, source_tag ORDER BY ts, auto_index) AS seq FROM win
),
starts AS (
    SELECT *, CASE WHEN v IS NOT NULL AND lag(v) OVER w IS NOT NULL AND v = lag(v) OVER w THEN 0 ELSE 1 END AS brk
    FROM ordered WINDOW w AS (PARTITION BY run_at, substation_id, source_tag ORDER BY seq)
),
grouped AS (
    SELECT *, CAST(sum(brk) OVER (PARTITION BY run_at, substation_id, source_tag ORDER BY seq
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS rg
    FROM starts
),
runs AS (SELECT *, count(*) OVER (PARTITION BY run_at, substation_id, source_tag, rg) AS nr FROM grouped),
flagged AS (SELECT * FROM runs WHERE nr >= 4),
first_flag AS (
    SELECT run_at, substation_id, source_tag, first(v ORDER BY ts, auto_index, seq) AS fv
    FROM flagged GROUP BY run_at, substation_id, source_tag
),
kept AS (SELECT run_at, substation_id, source_tag FROM first_flag WHERE fv IS DISTINCT FROM 0),
flags AS (SELECT DISTINCT run_at, substation_id, source_tag, ts, auto_index, rg, nr FROM flagged),
evidence AS (
    SELECT p.*, f.nr AS num_repeats
    FROM pulled p
    LEFT JOIN flags f ON p.run_at = f.run_at AND p.substation_id = f.substation_id AND p.source_tag = f.source_tag
                     AND p.ts = f.ts AND p.auto_index = f.auto_index
    SEMI JOIN kept k ON p.run_at = k.run_at AND p.substation_id = k.substation_id AND p.source_tag = k.source_tag
)
SELECT DISTINCT run_at, substation_id, substation_name, source_tag, num_repeats FROM evidence
