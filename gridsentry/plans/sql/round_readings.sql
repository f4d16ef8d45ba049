-- Power rounded to 2 decimals, halves to even on the binary value, NaN as NULL.
SELECT auto_index, substation_id, source_tag, ts,
       round_even(CASE WHEN isnan(attribute_1) THEN NULL ELSE attribute_1 END * 100, 0) / 100 AS attribute_1
FROM readings
