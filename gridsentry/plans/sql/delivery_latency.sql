-- Minutes from measurement to first delivery per feed, and measurements that no hourly run sees.
WITH clean AS (
    SELECT DISTINCT auto_index, substation_id, source_tag, ts,
           CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END AS v
    FROM readings
    WHERE auto_index IS NOT NULL AND source_tag IS NOT NULL AND regexp_full_match(substation_id, 'SS[0-9]+') AND ts >= TIMESTAMP '2020-01-01 00:00:00'
),
arrived AS (
    SELECT substation_id, source_tag, ts, min(stored_at) AS arrival
    FROM clean JOIN deliveries USING (auto_index) WHERE v IS NOT NULL GROUP BY ALL
),
timed AS (
    SELECT *, date_diff('microsecond', ts, arrival) / 60000000 AS minutes,
           NOT EXISTS (SELECT 1 FROM range(0, 6) h(k)
                       WHERE date_trunc('hour', ts + INTERVAL 4 HOUR) - k * INTERVAL 1 HOUR >= arrival) AS unseen
    FROM arrived
)
SELECT substation_id, source_tag, count(*) AS n_measurements, median(minutes) AS median_minutes,
       list_sort(list(minutes))[CAST(ceil(count(*) * 19 / 20) AS BIGINT)] AS p95_minutes,
       max(minutes) AS max_minutes, count(*) FILTER (WHERE unseen) AS n_unseen
FROM timed GROUP BY substation_id, source_tag
