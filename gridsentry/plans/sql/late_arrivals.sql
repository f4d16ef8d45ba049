-- Readings stored more than 60 minutes after a later reading of the same feed.
WITH d AS (SELECT DISTINCT auto_index, substation_id, source_tag, ts FROM readings),
w AS (
    SELECT *, max(ts) OVER (PARTITION BY substation_id, source_tag ORDER BY auto_index
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM d
)
SELECT auto_index, substation_id, source_tag, ts,
       CAST(floor(date_diff('second', ts, seen) / 60) AS BIGINT) AS lateness_minutes
FROM w WHERE seen IS NOT NULL AND seen - ts > INTERVAL 60 MINUTE
