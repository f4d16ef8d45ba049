-- Readings with the station master's attributes (left join on the exact id).
SELECT r.auto_index, r.substation_id, r.source_tag, r.ts,
       r.attribute_1,
       s.substation_name, s.energy_type, s.capacity
FROM readings r LEFT JOIN substations s ON r.substation_id = s.substation_id
