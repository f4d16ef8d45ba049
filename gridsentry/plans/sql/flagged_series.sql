-- Feeds with at least one run of 4 or more, with how much of them is in such runs.
WITH rows_ AS (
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
runs AS (
    SELECT substation_id, source_tag, rg AS repeat_group, min(ts) AS first_ts, max(ts) AS last_ts,
           max(v) AS value, count(*) AS num_repeats
    FROM grouped GROUP BY substation_id, source_tag, rg
)
SELECT substation_id, source_tag, CAST(sum(num_repeats) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(num_repeats) FILTER (WHERE num_repeats >= 4), 0) AS BIGINT) AS n_flagged_rows,
       count(*) FILTER (WHERE num_repeats >= 4) AS n_runs,
       max(num_repeats) FILTER (WHERE num_repeats >= 4) AS longest_run
FROM runs GROUP BY substation_id, source_tag HAVING count(*) FILTER (WHERE num_repeats >= 4) > 0
