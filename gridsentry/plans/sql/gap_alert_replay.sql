-- The hourly data-gap job replayed at each of the 168 whole hours up to the newest reading, no cap.
WITH bounds AS (SELECT date_trunc('hour', max(ts)) AS e FROM readings),
runs AS (SELECT unnest(generate_series(e - INTERVAL 167 HOUR, e, INTERVAL 1 HOUR)) AS run_at FROM bounds),
stamps AS (
    SELECT DISTINCT substation_id, ts FROM readings WHERE attribute_1 IS NOT NULL AND NOT isnan(attribute_1)
),
last AS (
    SELECT runs.run_at, s.substation_id, max(s.ts) AS last_ts
    FROM runs JOIN stamps s ON s.ts <= runs.run_at GROUP BY runs.run_at, s.substation_id
),
gap AS (
    SELECT *, CAST(floor(date_diff('second', last_ts, run_at) / 60) AS BIGINT) AS gap_minutes FROM last
),
lvl AS (
    SELECT g.*, (SELECT max(e.level) FROM escalation_levels e WHERE e.min_gap_minutes <= g.gap_minutes) AS level
    FROM gap g
),
unsent AS (
    SELECT * FROM lvl WHERE level IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM sent_alerts s WHERE s.substation_id = lvl.substation_id
                      AND s.last_ts = lvl.last_ts AND s.level = lvl.level)
),
sent AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY substation_id, last_ts, level ORDER BY run_at) AS k FROM unsent
    ) WHERE k = 1
),
parts AS (
    SELECT c.substation_id, c.level, lower(trim(p.part, ' ')) AS addr
    FROM gap_contacts c, LATERAL (SELECT unnest(string_split(coalesce(c.email, ''), ';')) AS part) p
),
directory AS (
    SELECT substation_id, level, list_sort(list_distinct(list(addr))) AS recipients
    FROM parts WHERE addr <> '' GROUP BY substation_id, level
)
SELECT s.run_at, s.substation_id, s.last_ts, s.gap_minutes, s.level,
       coalesce(d.recipients, CAST([] AS VARCHAR[])) AS recipients
FROM sent s LEFT JOIN directory d ON s.substation_id = d.substation_id AND s.level = d.level
