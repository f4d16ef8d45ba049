-- Silences of at least 60 minutes per station, the last one open until the newest reading time.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
stamps AS (
    SELECT DISTINCT substation_id, ts FROM readings, clock
    WHERE attribute_1 IS NOT NULL AND NOT isnan(attribute_1) AND ts <= clock.as_of
),
pairs AS (
    SELECT substation_id, ts AS gap_start, lead(ts) OVER (PARTITION BY substation_id ORDER BY ts) AS gap_end
    FROM stamps
)
SELECT substation_id, gap_start, gap_end,
       CAST(floor(date_diff('second', gap_start, coalesce(gap_end, clock.as_of)) / 60) AS BIGINT) AS gap_minutes
FROM pairs, clock
WHERE floor(date_diff('second', gap_start, coalesce(gap_end, clock.as_of)) / 60) >= 60
