-- Each measurement once, as last delivered, with the number of its deliveries.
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
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY substation_id, source_tag, ts ORDER BY auto_index DESC) AS place,
           count(*) OVER (PARTITION BY substation_id, source_tag, ts) AS n_deliveries
    FROM clean
)
SELECT substation_id, source_tag, ts, auto_index, attribute_1, attribute_2, attribute_3, attribute_4, attribute_5, n_deliveries
FROM numbered WHERE place = 1
