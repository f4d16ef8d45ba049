-- One value per station and quarter-hour from its first to its last; short holes lie on a straight line.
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
           avg(v) FILTER (WHERE source_tag = 'PSS_METER_RES') AS m, avg(v) FILTER (WHERE source_tag = 'PSS_CLIENT_GEN') AS c
    FROM latest WHERE v IS NOT NULL AND source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES', 'PSS_CLIENT_GEN') GROUP BY ALL
),
span AS (
    SELECT substation_id, unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM means GROUP BY substation_id
),
placed AS (
    SELECT substation_id, slot, coalesce(s, m, c) AS p,
           CASE WHEN s IS NOT NULL THEN 'PSS_SCADA_CLT' WHEN m IS NOT NULL THEN 'PSS_METER_RES'
                WHEN c IS NOT NULL THEN 'PSS_CLIENT_GEN' END AS tag
    FROM span LEFT JOIN means USING (substation_id, slot)
),
sides AS (
    SELECT *, last_value(CASE WHEN p IS NOT NULL THEN slot END IGNORE NULLS) OVER before AS slot0,
           last_value(p IGNORE NULLS) OVER before AS p0,
           first_value(CASE WHEN p IS NOT NULL THEN slot END IGNORE NULLS) OVER after AS slot1,
           first_value(p IGNORE NULLS) OVER after AS p1
    FROM placed
    WINDOW before AS (PARTITION BY substation_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           after AS (PARTITION BY substation_id ORDER BY slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT substation_id, slot AS slot_start,
       CASE WHEN p IS NOT NULL THEN p WHEN slot1 - slot0 <= INTERVAL 75 MINUTE
            THEN p0 + (p1 - p0) * date_diff('minute', slot0, slot) / date_diff('minute', slot0, slot1) END AS power_mw,
       CASE WHEN p IS NOT NULL THEN tag WHEN slot1 - slot0 <= INTERVAL 75 MINUTE THEN 'interpolated' ELSE 'missing' END AS origin
FROM sides
