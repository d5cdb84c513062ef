-- Per (person, company) of the relation data: the person's sorted distinct roles there, and the adverse records of
-- that company whose cleaned party list names the person.
WITH p AS (SELECT source_key AS person_key, destination_key AS company_key, min(trimws(source_name)) AS person_name,
                  min(trimws(destination_name)) AS company_name, list_sort(list_distinct(list(position))) AS roles
           FROM party_relations WHERE source_isperson = 1 GROUP BY 1, 2),
names AS (SELECT record_id, registry_id,
                 unnest(list_filter(list_transform(string_split_regex(party_names, '[、;；，,]'),
                                                   lambda x: translate(trimws(x), '（）［］｛｝', '()[]{}')),
                                    lambda x: x NOT IN ('', ' ', 'null', 'NULL', 'None', 'N/A', '--'))) AS party_name
          FROM adverse_records WHERE registry_id IS NOT NULL),
c AS (SELECT registry_id AS company_key, party_name AS person_name, count(DISTINCT record_id) AS n_cases FROM names GROUP BY 1, 2)
SELECT p.person_key, p.person_name, p.company_key, p.company_name, p.roles, coalesce(c.n_cases, 0) AS n_cases
FROM p LEFT JOIN c ON c.company_key = p.company_key AND c.person_name = p.person_name
