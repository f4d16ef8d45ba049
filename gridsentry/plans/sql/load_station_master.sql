-- The station master as stored (its ids are unique and present).
SELECT substation_id, substation_name, energy_type, capacity FROM substations
