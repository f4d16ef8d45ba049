-- Feeds with timestamps off the 15-minute grid.
SELECT substation_id, source_tag, count(*) AS n_rows,
       count(*) FILTER (WHERE ts <> time_bucket(INTERVAL 15 MINUTE, ts)) AS n_off_grid,
       count(*) FILTER (WHERE ts <> time_bucket(INTERVAL 15 MINUTE, ts)) / count(*) AS off_grid_share
FROM readings GROUP BY substation_id, source_tag
HAVING count(*) FILTER (WHERE ts <> time_bucket(INTERVAL 15 MINUTE, ts)) > 0
