-- Readings from two hours before to two hours after the last New Year midnight in the data.
WITH ny AS (SELECT make_timestamp(year(max(ts)), 1, 1, 0, 0, 0) AS m FROM readings)
SELECT r.* FROM readings r, ny
WHERE r.ts >= ny.m - INTERVAL 2 HOUR AND r.ts <= ny.m + INTERVAL 2 HOUR
