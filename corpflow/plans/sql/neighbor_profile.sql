-- Per company: distinct investees, provinces of investors and investees, and whether any of them is listed.
WITH m AS (SELECT corp_code, registry_id, province_code FROM master('20240331')),
h AS (SELECT DISTINCT source_key AS s, destination_key AS d FROM party_relations
      WHERE position IN ('股东', '投资') AND source_isperson = 0 AND destination_isperson = 0 AND source_key <> destination_key),
l AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240331' AND is_listed = 1 AND registry_id IS NOT NULL)
SELECT m.corp_code,
       (SELECT count(*) FROM h WHERE h.s = m.registry_id) AS n_investees,
       (SELECT count(DISTINCT p.province_code) FROM h JOIN m p ON p.registry_id = h.s WHERE h.d = m.registry_id) AS n_investor_provinces,
       (SELECT count(DISTINCT p.province_code) FROM h JOIN m p ON p.registry_id = h.d WHERE h.s = m.registry_id) AS n_investee_provinces,
       CAST(m.registry_id IN (SELECT h.s FROM h JOIN l ON l.registry_id = h.d UNION SELECT h.d FROM h JOIN l ON l.registry_id = h.s)
            AND m.registry_id IS NOT NULL AS INT) AS has_listed
FROM m
