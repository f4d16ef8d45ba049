-- Enriched readings of stations whose energy type is exactly 'SOLAR'.
SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
       r.attribute_1,
       s.substation_name, s.energy_type, s.capacity
FROM readings r JOIN substations s ON r.substation_id = s.substation_id
WHERE s.energy_type = 'SOLAR'
