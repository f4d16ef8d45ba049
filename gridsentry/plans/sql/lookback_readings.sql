-- Readings from 4 hours before the newest reading time onward.
SELECT auto_index, substation_id, source_tag, ts,
       attribute_1
FROM readings WHERE ts >= (SELECT max(ts) FROM readings) - INTERVAL 4 HOUR
