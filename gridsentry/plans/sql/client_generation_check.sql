-- Client generation against the SCADA point nearest in time, at most 450 seconds away.
WITH points AS (
    SELECT substation_id, source_tag, ts, avg(attribute_1) AS v FROM readings
    WHERE attribute_1 IS NOT NULL AND NOT isnan(attribute_1) AND source_tag IN ('PSS_CLIENT_GEN', 'PSS_SCADA_CLT')
    GROUP BY ALL
),
pairs AS (
    SELECT c.substation_id, c.ts, c.v, s.ts AS near_ts, s.v AS near_v,
           row_number() OVER (PARTITION BY c.substation_id, c.ts ORDER BY abs(date_diff('microsecond', s.ts, c.ts)), s.ts) AS place
    FROM points c LEFT JOIN points s
      ON s.substation_id = c.substation_id AND s.source_tag = 'PSS_SCADA_CLT'
     AND s.ts BETWEEN c.ts - INTERVAL 450 SECOND AND c.ts + INTERVAL 450 SECOND
    WHERE c.source_tag = 'PSS_CLIENT_GEN'
)
SELECT substation_id, count(*) AS n_points, count(near_ts) AS n_matched,
       sum(abs(v - near_v)) / nullif(sum(abs(near_v)), 0) AS disagreement,
       median(date_diff('microsecond', near_ts, ts) / 1000000) AS median_offset_seconds
FROM pairs WHERE place = 1 GROUP BY substation_id
