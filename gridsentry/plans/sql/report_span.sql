-- First and last timestamp of the 4-hour pull, with its label.
WITH pulled AS (SELECT ts FROM readings WHERE ts >= (SELECT max(ts) FROM readings) - INTERVAL 4 HOUR)
SELECT min(ts) AS first_ts, max(ts) AS last_ts,
       strftime(min(ts), '%d %b %H:%M') || ' to ' || strftime(max(ts), '%H:%M') AS label
FROM pulled HAVING count(*) > 0
