-- Registered representatives (run snapshot) differing from representatives disclosed in the relation data.
WITH r AS (SELECT DISTINCT registry_id, clean(frname) AS registered FROM corp_registry
           WHERE dt = '20240331' AND registry_id IS NOT NULL AND clean(frname) IS NOT NULL),
d AS (SELECT DISTINCT destination_key AS registry_id, trimws(source_name) AS disclosed FROM party_relations
      WHERE position = '法定代表人' AND source_isperson = 1 AND source_name IS NOT NULL)
SELECT r.registry_id, r.registered, d.disclosed FROM r JOIN d USING (registry_id) WHERE r.registered <> d.disclosed
