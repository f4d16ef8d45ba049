-- Daily quality of each station: completeness, stuck values, source discrepancy and silence.
WITH clean AS (
    SELECT DISTINCT auto_index, substation_id, source_tag, ts,
           CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v
    FROM readings
    WHERE auto_index IS NOT NULL AND source_tag IS NOT NULL AND regexp_full_match(substation_id, 'SS[0-9]+') AND ts >= TIMESTAMP '2020-01-01 00:00:00'
),
days AS (SELECT DISTINCT CAST(ts AS DATE) AS day FROM clean),
stations AS (
    SELECT substation_id, min(CAST(ts AS DATE)) AS first_day, count(DISTINCT source_tag) AS n_tags FROM clean GROUP BY ALL
),
slots AS (
    SELECT substation_id, CAST(ts AS DATE) AS day, count(DISTINCT (source_tag, time_bucket(INTERVAL 15 MINUTE, ts))) AS n
    FROM clean WHERE v IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT c.substation_id, c.source_tag, c.ts, round_even(v * 100, 0) / 100 AS r,
           row_number() OVER (PARTITION BY c.substation_id, c.source_tag ORDER BY ts, auto_index) AS seq
    FROM clean c LEFT JOIN substations s USING (substation_id)
    WHERE NOT (s.energy_type IS NOT DISTINCT FROM 'SOLAR'
               AND (CAST(c.ts AS TIME) <= TIME '06:30:00' OR CAST(c.ts AS TIME) >= TIME '17:45:00'))
),
numbered AS (
    SELECT *, seq - row_number() OVER (PARTITION BY substation_id, source_tag, r ORDER BY seq) AS run FROM series
),
sized AS (SELECT *, count(*) OVER (PARTITION BY substation_id, source_tag, r, run) AS n FROM numbered WHERE r IS NOT NULL),
stuck AS (
    SELECT substation_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE n >= 4 AND r != 0) / count(*) AS stuck_share
    FROM sized GROUP BY ALL
),
pairs AS (
    SELECT c.substation_id, s.substation_name, s.capacity, c.ts, avg(v) FILTER (WHERE source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(v) FILTER (WHERE source_tag = 'PSS_METER_RES') AS me
    FROM clean c JOIN substations s USING (substation_id)
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL AND v IS NOT NULL
    GROUP BY ALL
),
apart AS (
    SELECT substation_id, CAST(ts AS DATE) AS day, median(round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100) AS median_pct
    FROM pairs
    WHERE sc + 0.00001 != 0 AND me IS NOT NULL AND CAST(ts AS TIME) > TIME '06:30:00' AND CAST(ts AS TIME) < TIME '17:45:00'
    GROUP BY ALL
),
stamps AS (SELECT DISTINCT substation_id, ts FROM clean WHERE v IS NOT NULL),
silences AS (
    SELECT substation_id, ts AS a, coalesce(lead(ts) OVER (PARTITION BY substation_id ORDER BY ts), (SELECT max(ts) FROM clean)) AS b
    FROM stamps
),
silent AS (
    SELECT substation_id, day, CAST(floor(sum(date_diff('microsecond', greatest(a, day), least(b, day + INTERVAL 1 DAY))) / 60000000) AS BIGINT) AS n
    FROM (SELECT *, CAST(unnest(generate_series(CAST(a AS DATE), CAST(b AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) AS day
          FROM silences WHERE b - a >= INTERVAL 1 HOUR)
    GROUP BY ALL
),
rows_ AS (
    SELECT d.day, t.substation_id, coalesce(slots.n, 0) / (96 * n_tags) AS completeness, stuck_share, median_pct,
           coalesce(silent.n, 0) AS silent_minutes
    FROM days d JOIN stations t ON t.first_day <= d.day
    LEFT JOIN slots ON slots.substation_id = t.substation_id AND slots.day = d.day
    LEFT JOIN stuck ON stuck.substation_id = t.substation_id AND stuck.day = d.day
    LEFT JOIN apart ON apart.substation_id = t.substation_id AND apart.day = d.day
    LEFT JOIN silent ON silent.substation_id = t.substation_id AND silent.day = d.day
),
counted AS (
    SELECT *, CAST(coalesce(stuck_share > 0, false) AS INTEGER) + CAST(coalesce(median_pct >= 15, false) AS INTEGER)
              + CAST(silent_minutes > 0 AS INTEGER) AS issues
    FROM rows_
)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY issues DESC, completeness, substation_id) AS INTEGER) AS priority
FROM counted
