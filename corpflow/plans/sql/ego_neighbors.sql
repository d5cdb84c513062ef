-- Distinct company parties within degree 2 of each root, with their smallest degree and smallest trimmed name there.
WITH e AS (SELECT corp_code, source_key AS k, trimws(source_name) AS nm, source_degree AS d FROM party_relations WHERE source_isperson = 0
           UNION ALL SELECT corp_code, destination_key, trimws(destination_name), destination_degree FROM party_relations WHERE destination_isperson = 0),
f AS (SELECT * FROM e WHERE d BETWEEN 1 AND 2),
m AS (SELECT corp_code, k, min(d) AS d FROM f GROUP BY 1, 2)
SELECT m.corp_code, m.k AS party_key, min(f.nm) AS party_name, CAST(m.d AS INTEGER) AS degree
FROM m JOIN f ON f.corp_code = m.corp_code AND f.k = m.k AND f.d = m.d GROUP BY m.corp_code, m.k, m.d
