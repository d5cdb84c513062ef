-- 1 when a related company within degree 2 has a legal representative equal to one of the company's own.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
reps AS (SELECT DISTINCT corp_code, registry_id, regexp_replace(frname, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS rep
         FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
reps2 AS (SELECT * FROM reps WHERE rep IS NOT NULL AND rep NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')),
own_ids AS (SELECT DISTINCT corp_code, registry_id FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree IN (1, 2)
         UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree IN (1, 2)),
related AS (SELECT * FROM ends e WHERE NOT EXISTS (SELECT 1 FROM own_ids o WHERE o.corp_code = e.corp_code AND o.registry_id = e.k)),
hit AS (SELECT DISTINCT r.corp_code FROM related r JOIN reps2 x ON x.registry_id = r.k
        JOIN reps2 own ON own.corp_code = r.corp_code AND own.rep = x.rep)
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS legal_multi_company
FROM spine s LEFT JOIN hit USING (corp_code)
