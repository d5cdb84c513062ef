-- Degree-1 related companies of each root alive in snapshots 20240229 and 20240331.
WITH n AS (SELECT DISTINCT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
           UNION SELECT DISTINCT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
o AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240229'),
w AS (SELECT DISTINCT registry_id FROM corp_registry WHERE dt = '20240331'),
c AS (SELECT n.corp_code, count(o.registry_id) AS n_old, count(w.registry_id) AS n_new
      FROM n LEFT JOIN o ON o.registry_id = n.k LEFT JOIN w ON w.registry_id = n.k GROUP BY 1),
roots AS (SELECT DISTINCT corp_code FROM party_relations)
SELECT roots.corp_code, coalesce(c.n_old, 0) AS n_old, coalesce(c.n_new, 0) AS n_new,
       coalesce(c.n_new, 0) - coalesce(c.n_old, 0) AS change
FROM roots LEFT JOIN c USING (corp_code)
