-- Logged silences whose station has delivered a value since the last alert about them.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
sent AS (SELECT s.* FROM sent_alerts s, clock WHERE sent_at <= as_of),
alerted AS (SELECT substation_id, last_ts, max(sent_at) AS sent_at, max(level) AS top_level FROM sent GROUP BY ALL),
back AS (
    SELECT a.substation_id, a.last_ts, a.top_level, min(r.ts) AS resumed_at
    FROM alerted a JOIN readings r ON r.substation_id = a.substation_id AND r.ts > a.sent_at
    WHERE r.attribute_1 IS NOT NULL AND NOT isnan(r.attribute_1) GROUP BY ALL
),
addresses AS (
    SELECT substation_id, level, lower(trim(unnest(string_split(email, ';')))) AS address FROM gap_contacts
),
told AS (
    SELECT s.substation_id, s.last_ts, list_sort(list(DISTINCT address)) AS recipients
    FROM sent s JOIN addresses a ON a.substation_id = s.substation_id AND a.level = s.level
    WHERE address != '' GROUP BY ALL
)
SELECT b.substation_id, b.last_ts, resumed_at,
       CAST(floor(date_diff('microsecond', b.last_ts, resumed_at) / 60000000) AS BIGINT) AS outage_minutes,
       top_level, coalesce(recipients, CAST([] AS VARCHAR[])) AS recipients
FROM back b LEFT JOIN told t ON t.substation_id = b.substation_id AND t.last_ts = b.last_ts
