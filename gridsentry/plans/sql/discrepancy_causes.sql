-- The shift of the meter's clock, and the factor, that explain most of its difference from SCADA.
WITH clean AS (
    SELECT DISTINCT auto_index, substation_id, source_tag, ts,
           CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v
    FROM readings
    WHERE auto_index IS NOT NULL AND source_tag IS NOT NULL AND regexp_full_match(substation_id, 'SS[0-9]+') AND ts >= TIMESTAMP '2020-01-01 00:00:00'
),
latest AS (
    SELECT substation_id, source_tag, ts, time_bucket(INTERVAL 15 MINUTE, ts) AS slot, v
    FROM clean QUALIFY row_number() OVER (PARTITION BY substation_id, source_tag, ts ORDER BY auto_index DESC) = 1
),
means AS (
    SELECT substation_id, slot, avg(v) FILTER (WHERE source_tag = 'PSS_SCADA_CLT') AS s,
           avg(v) FILTER (WHERE source_tag = 'PSS_METER_RES') AS m
    FROM latest WHERE v IS NOT NULL AND source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES') GROUP BY ALL
),
pairs AS (
    SELECT a.substation_id, k, a.s, b.m
    FROM (SELECT *, unnest(range(-24, 25)) AS k FROM means WHERE s IS NOT NULL) a
    JOIN means b ON a.substation_id = b.substation_id AND b.slot = a.slot + a.k * INTERVAL 15 MINUTE AND b.m IS NOT NULL
),
factors AS (
    SELECT substation_id, k, sum(s * m) / sum(s * s) AS factor FROM pairs GROUP BY ALL
    HAVING count(*) FILTER (WHERE s != 0 AND m != 0) >= 96
),
fits AS (
    SELECT substation_id, k, factor, count(*) AS n_pairs, round(sum((m - factor * s) ** 2) / sum(m * m), 6) AS unexplained,
           sum((m - s) ** 2) / sum(m * m) AS raw
    FROM pairs JOIN factors USING (substation_id, k) GROUP BY ALL
)
SELECT substation_id, CAST(15 * k AS INTEGER) AS shift_minutes, factor, unexplained, n_pairs,
       max(CASE WHEN k = 0 THEN raw END) OVER (PARTITION BY substation_id) AS raw_disagreement
FROM fits QUALIFY row_number() OVER (PARTITION BY substation_id ORDER BY unexplained, abs(k), k) = 1
