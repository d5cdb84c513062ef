-- Unlisted companies held by listed ones, and companies around listed ones with branch-like names.
WITH l AS (SELECT DISTINCT corp_code, registry_id FROM corp_registry WHERE dt = '20240331' AND is_listed = 1),
held AS (SELECT DISTINCT destination_key AS registry_id FROM party_relations
         WHERE position IN ('股东', '投资') AND destination_isperson = 0 AND source_key IN (SELECT registry_id FROM l WHERE registry_id IS NOT NULL)
           AND destination_key NOT IN (SELECT registry_id FROM l WHERE registry_id IS NOT NULL)),
ends AS (SELECT source_key AS registry_id, source_name AS name FROM party_relations
         WHERE source_isperson = 0 AND corp_code IN (SELECT corp_code FROM l)
         UNION ALL SELECT destination_key, destination_name FROM party_relations
         WHERE destination_isperson = 0 AND corp_code IN (SELECT corp_code FROM l)),
branch AS (SELECT DISTINCT registry_id FROM ends WHERE regexp_matches(name, '分公司|分厂|分店|分支机构|分行|支行|营业部'))
SELECT registry_id, (held.registry_id IS NOT NULL)::INT AS is_held, (branch.registry_id IS NOT NULL)::INT AS is_branch
FROM held FULL JOIN branch USING (registry_id)
