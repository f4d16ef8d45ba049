-- Enriched readings without solar rows at or before 06:30 or at or after 17:45.
SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
       r.attribute_1,
       s.substation_name, s.energy_type, s.capacity
FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id
WHERE NOT (s.energy_type IS NOT DISTINCT FROM 'SOLAR'
           AND (CAST(r.ts AS TIME) <= TIME '06:30:00' OR CAST(r.ts AS TIME) >= TIME '17:45:00'))
