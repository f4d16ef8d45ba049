-- With no station list every reading is selected.
SELECT auto_index, substation_id, source_tag, ts,
       attribute_1
FROM readings
