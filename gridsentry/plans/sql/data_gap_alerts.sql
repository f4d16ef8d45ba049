-- The hourly data-gap job at the newest reading time, no station filter, no cap.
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
),
parts AS (
    SELECT c.substation_id, c.level, lower(trim(p.part, ' ')) AS addr
    FROM gap_contacts c, LATERAL (SELECT unnest(string_split(coalesce(c.email, ''), ';')) AS part) p
),
addrs AS (
    SELECT substation_id, level, list_sort(list_distinct(list(addr))) AS recipients
    FROM parts WHERE addr <> '' GROUP BY substation_id, level
),
counts AS (SELECT substation_id, level, count(*) AS n_rows FROM gap_contacts GROUP BY substation_id, level),
directory AS (SELECT a.substation_id, a.level, a.recipients FROM addrs a),
due AS (
    SELECT substation_id, last_ts, gap_minutes, level FROM lvl
    WHERE level IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM sent_alerts s WHERE s.substation_id = lvl.substation_id
                      AND s.last_ts = lvl.last_ts AND s.level = lvl.level)
),
routed AS (
    SELECT d.*, coalesce(r.recipients, CAST([] AS VARCHAR[])) AS recipients
    FROM due d LEFT JOIN directory r ON d.substation_id = r.substation_id AND d.level = r.level
)
SELECT substation_id, last_ts, gap_minutes, level, recipients FROM routed
