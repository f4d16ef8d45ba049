-- Chart data per alerted station: title and distinct SCADA and meter points by time.
WITH clock AS (SELECT max(ts) AS as_of FROM readings),
pulled AS (
    SELECT r.substation_id, r.source_tag, r.ts,
           CASE WHEN isnan(r.attribute_1) THEN NULL ELSE r.attribute_1 END AS v
    FROM readings r, clock
    WHERE r.ts >= clock.as_of - INTERVAL 4 HOUR
),
slots AS (
    SELECT p.substation_id, s.substation_name, s.energy_type, s.capacity, p.ts,
           avg(p.v) FILTER (WHERE p.source_tag = 'PSS_SCADA_CLT') AS sc,
           avg(p.v) FILTER (WHERE p.source_tag = 'PSS_METER_RES') AS me
    FROM pulled p JOIN substations s ON p.substation_id = s.substation_id
    WHERE s.energy_type = 'SOLAR' AND s.substation_name IS NOT NULL AND s.capacity IS NOT NULL
      AND p.v IS NOT NULL
    GROUP BY p.substation_id, s.substation_name, s.energy_type, s.capacity, p.ts
),
pct AS (
    SELECT *, abs(sc - me) AS d,
           CASE WHEN sc + 0.00001 = 0 THEN NULL
                ELSE round_even(abs(sc - me) / (sc + 0.00001) * 100, 0) / 100 * 100 END AS p
    FROM slots WHERE sc IS NOT NULL AND me IS NOT NULL
),
anchor AS (SELECT max(ts) AS a FROM pct),
win AS (
    SELECT substation_id, substation_name, p FROM pct, anchor
    WHERE ts >= anchor.a - INTERVAL 3 HOUR AND p IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY substation_id, substation_name ORDER BY p) AS rn,
           count(*) OVER (PARTITION BY substation_id, substation_name) AS n
    FROM win
),
aggs AS (
    SELECT substation_id, substation_name, 'median' AS f, avg(p) AS agg
    FROM ranked WHERE rn IN ((n + 1) // 2, (n + 2) // 2) GROUP BY ALL
),
alerts AS (
    SELECT substation_id, substation_name, round_even(agg * 100, 0) / 100 AS diff_pct, f
    FROM aggs WHERE agg >= 15
),
evidence AS (
    SELECT pct.*, alerts.diff_pct, alerts.f AS diff_func
    FROM pct JOIN alerts ON pct.substation_id = alerts.substation_id AND pct.substation_name = alerts.substation_name
),
titles AS (
    SELECT substation_id,
           substation_id || ' ' || coalesce(arg_max(substation_name, (diff_func, diff_pct)), '') || ' '
           || regexp_replace(printf('%.2f', arg_max(diff_pct, (diff_func, diff_pct))), '(\.\d)0$', '\1')
           || '% [' || array_to_string(list_sort(list_distinct(list(diff_func)), 'DESC'), ',') || ']' AS title
    FROM evidence GROUP BY substation_id
)
,
points AS (
    SELECT substation_id, list({'ts': ts, 'pss_scada_clt': sc, 'pss_meter_res': me} ORDER BY ts) AS points
    FROM (SELECT DISTINCT substation_id, ts, sc, me FROM evidence) GROUP BY substation_id
)
SELECT t.substation_id, t.title, p.points FROM titles t JOIN points p ON t.substation_id = p.substation_id
