-- One summary row for the hourly stuck-value report.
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
flagged AS (SELECT * FROM runs WHERE nr >= 4),
first_flag AS (
    SELECT substation_id, source_tag, first(v ORDER BY ts, auto_index, seq) AS fv
    FROM flagged GROUP BY substation_id, source_tag
),
kept AS (SELECT substation_id, source_tag FROM first_flag WHERE fv IS DISTINCT FROM 0),
flags AS (SELECT DISTINCT substation_id, source_tag, ts, auto_index, rg, nr FROM flagged),
evidence AS (
    SELECT p.*, f.rg AS repeat_group, f.nr AS num_repeats
    FROM pulled p
    LEFT JOIN flags f ON p.substation_id = f.substation_id AND p.source_tag = f.source_tag
                     AND p.ts = f.ts AND p.auto_index = f.auto_index
    SEMI JOIN kept k ON p.substation_id = k.substation_id AND p.source_tag = k.source_tag
),
titles AS (
    SELECT printf('%s_%s: %s (%d repeats)', substation_id, coalesce(max(substation_name), ''), source_tag,
                  max(num_repeats)) AS title
    FROM evidence GROUP BY substation_id, source_tag
),
span AS (SELECT min(ts) AS first_ts, max(ts) AS last_ts FROM flagged)
SELECT 'DATA ALERTS: REPEATED TIMESTAMPS (' || strftime(span.first_ts, '%H:%M') || ' to '
       || strftime(span.last_ts, '%H:%M') || ')' AS subject, span.first_ts, span.last_ts,
       (SELECT count(*) FROM titles) AS n_alerts, (SELECT list_sort(list(title)) FROM titles) AS titles
FROM span WHERE (SELECT count(*) FROM titles) > 0
