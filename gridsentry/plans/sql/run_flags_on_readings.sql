-- Every reading with its run number and length where the run has 4 or more rows.
WITH enriched AS (
    SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
           round_even(CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END * 100, 0) / 100 AS v,
           s.energy_type
    FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id
),
rows_ AS (
    SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
           round_even(CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END * 100, 0) / 100 AS v
    FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id
    WHERE NOT (s.energy_type IS NOT DISTINCT FROM 'SOLAR'
               AND (CAST(r.ts AS TIME) <= TIME '06:30:00' OR CAST(r.ts AS TIME) >= TIME '17:45:00'))
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY substation_id, source_tag ORDER BY ts, auto_index) AS seq
    FROM rows_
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
runs AS (SELECT *, count(*) OVER (PARTITION BY substation_id, source_tag, rg) AS nr FROM grouped)
SELECT auto_index, substation_id, source_tag, ts, v AS attribute_1,
       CASE WHEN nr >= 4 THEN rg END AS repeat_group, CASE WHEN nr >= 4 THEN nr END AS num_repeats
FROM runs
UNION ALL
SELECT auto_index, substation_id, source_tag, ts, v, NULL, NULL FROM enriched
WHERE energy_type IS NOT DISTINCT FROM 'SOLAR'
  AND (CAST(ts AS TIME) <= TIME '06:30:00' OR CAST(ts AS TIME) >= TIME '17:45:00')
