-- Latest time each station delivered a power value.
SELECT substation_id, max(ts) AS last_ts
FROM readings
WHERE attribute_1 IS NOT NULL AND NOT isnan(attribute_1)
GROUP BY substation_id
