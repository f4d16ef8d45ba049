-- Readings within 3 hours of the newest timestamp, with that anchor on each row.
WITH anchor AS (SELECT max(ts) AS anchor FROM readings)
SELECT auto_index, substation_id, source_tag, ts,
       attribute_1, anchor.anchor
FROM readings, anchor WHERE ts >= anchor.anchor - INTERVAL 3 HOUR
