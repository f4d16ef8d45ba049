-- Current status per station: its newest logged escalation.
SELECT DISTINCT substation_id, last_ts, level, sent_at FROM (
    SELECT *, row_number() OVER (PARTITION BY substation_id ORDER BY sent_at DESC, level DESC, last_ts DESC) AS k
    FROM sent_alerts
) WHERE k = 1
