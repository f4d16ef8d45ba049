-- Clean, sorted, distinct recipient addresses per station and level.
WITH parts AS (
    SELECT c.substation_id, c.level, lower(trim(p.part, ' ')) AS addr
    FROM gap_contacts c, LATERAL (SELECT unnest(string_split(coalesce(c.email, ''), ';')) AS part) p
),
addrs AS (
    SELECT substation_id, level, list_sort(list_distinct(list(addr))) AS recipients
    FROM parts WHERE addr <> '' GROUP BY substation_id, level
),
counts AS (SELECT substation_id, level, count(*) AS n_rows FROM gap_contacts GROUP BY substation_id, level)
SELECT a.substation_id, a.level, a.recipients, c.n_rows
FROM addrs a JOIN counts c ON a.substation_id = c.substation_id AND a.level = c.level
