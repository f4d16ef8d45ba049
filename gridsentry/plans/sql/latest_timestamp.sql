-- Newest reading time and number of readings.
SELECT max(ts) AS latest_ts, count(*) AS n_rows FROM readings
