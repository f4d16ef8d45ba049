-- Per feed and day: rows and distinct quarter-hour slots holding a value, out of 96.
SELECT substation_id, source_tag, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT CASE WHEN attribute_1 IS NOT NULL AND NOT isnan(attribute_1) THEN time_bucket(INTERVAL 15 MINUTE, ts) END) AS n_slots,
       count(DISTINCT CASE WHEN attribute_1 IS NOT NULL AND NOT isnan(attribute_1) THEN time_bucket(INTERVAL 15 MINUTE, ts) END) / 96.0 AS completeness
FROM readings GROUP BY substation_id, source_tag, CAST(ts AS DATE)
