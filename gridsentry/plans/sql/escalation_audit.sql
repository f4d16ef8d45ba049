-- Escalations due by the clean readings, against those logged.
WITH clean AS (
SELECT DISTINCT auto_index, substation_id, source_tag, ts,
       CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS attribute_1,
       CASE WHEN isnan(attribute_2) THEN NULL ELSE attribute_2 END AS attribute_2,
       CASE WHEN isnan(attribute_3) THEN NULL ELSE attribute_3 END AS attribute_3,
       CASE WHEN isnan(attribute_4) THEN NULL ELSE attribute_4 END AS attribute_4,
       CASE WHEN isnan(attribute_5) THEN NULL ELSE attribute_5 END AS attribute_5
FROM readings
WHERE auto_index IS NOT NULL AND substation_id IS NOT NULL AND source_tag IS NOT NULL AND ts IS NOT NULL
  AND regexp_full_match(substation_id, 'SS[0-9]+') AND ts >= TIMESTAMP '2020-01-01 00:00:00'
),
clock AS (SELECT max(ts) AS as_of, min(ts) AS first_ts FROM clean),
stamps AS (SELECT DISTINCT substation_id, ts FROM clean WHERE attribute_1 IS NOT NULL),
silences AS (
    SELECT substation_id, ts AS last_ts, lead(ts) OVER (PARTITION BY substation_id ORDER BY ts) AS gap_end FROM stamps
),
due AS (
    SELECT substation_id, last_ts, level, last_ts + min_gap_minutes * INTERVAL 1 MINUTE AS due_at, gap_end
    FROM silences, escalation_levels, clock
    WHERE last_ts + min_gap_minutes * INTERVAL 1 MINUTE <= coalesce(gap_end, as_of)
),
logged AS (
    SELECT substation_id, last_ts, level, min(sent_at) AS first_sent_at FROM sent_alerts, clock WHERE sent_at <= as_of GROUP BY ALL
)
SELECT substation_id, last_ts, level,
       CASE WHEN due_at IS NOT NULL AND first_sent_at IS NOT NULL THEN 'sent' WHEN due_at IS NOT NULL THEN 'unsent'
            WHEN last_ts < first_ts THEN 'before_history' ELSE 'unfounded' END AS status,
       due_at, gap_end, first_sent_at,
       CAST(floor(date_diff('microsecond', due_at, first_sent_at) / 60000000) AS BIGINT) AS delay_minutes
FROM due FULL JOIN logged USING (substation_id, last_ts, level), clock
