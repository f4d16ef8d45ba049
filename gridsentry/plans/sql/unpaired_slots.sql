-- Station timestamps where exactly one of SCADA and meter delivered a value.
WITH c AS (
    SELECT substation_id, ts,
           count(*) FILTER (WHERE source_tag = 'PSS_SCADA_CLT') AS n_scada,
           count(*) FILTER (WHERE source_tag = 'PSS_METER_RES') AS n_meter
    FROM readings
    WHERE source_tag IN ('PSS_SCADA_CLT', 'PSS_METER_RES') AND attribute_1 IS NOT NULL AND NOT isnan(attribute_1)
    GROUP BY substation_id, ts
)
SELECT substation_id, ts,
       CASE WHEN n_meter = 0 THEN 'PSS_SCADA_CLT' ELSE 'PSS_METER_RES' END AS present_tag,
       CASE WHEN n_meter = 0 THEN 'PSS_METER_RES' ELSE 'PSS_SCADA_CLT' END AS missing_tag,
       CASE WHEN n_meter = 0 THEN n_scada ELSE n_meter END AS n_rows
FROM c WHERE (n_scada = 0) <> (n_meter = 0)
