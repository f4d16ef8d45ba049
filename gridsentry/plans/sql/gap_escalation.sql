-- Highest unsent escalation level per silent station at the newest reading time.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
last AS (
    SELECT substation_id, max(ts) AS last_ts FROM readings, clock
    WHERE attribute_1 IS NOT NULL AND NOT isnan(attribute_1) AND ts <= clock.as_of
    GROUP BY substation_id
),
gap AS (
    SELECT l.substation_id, l.last_ts,
           CAST(floor(date_diff('second', l.last_ts, clock.as_of) / 60) AS BIGINT) AS gap_minutes
    FROM last l, clock
),
lvl AS (
    SELECT g.*, (SELECT max(e.level) FROM escalation_levels e WHERE e.min_gap_minutes <= g.gap_minutes) AS level
    FROM gap g
)
SELECT substation_id, last_ts, gap_minutes, level FROM lvl
WHERE level IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sent_alerts s WHERE s.substation_id = lvl.substation_id
                  AND s.last_ts = lvl.last_ts AND s.level = lvl.level)
