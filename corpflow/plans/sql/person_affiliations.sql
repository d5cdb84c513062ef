-- Outside posts and investments of each company's people, keys of one person joined through shared companies.
WITH RECURSIVE e AS (
    SELECT DISTINCT destination_key AS company_key, source_key AS person_key, clean(source_name) AS name, position, destination_degree AS degree
    FROM party_relations WHERE source_isperson = 1 AND destination_isperson = 0),
same AS (SELECT DISTINCT a.person_key AS a, b.person_key AS b FROM e a JOIN e b ON a.company_key = b.company_key AND a.name = b.name),
reach(a, b) AS (SELECT person_key, person_key FROM e UNION SELECT reach.a, same.b FROM reach JOIN same ON reach.b = same.a),
ids AS (SELECT a AS person_key, max(b) AS person_id FROM reach GROUP BY 1),
t AS (SELECT person_id, company_key, coalesce(bool_or(position IN ('法定代表人', '董事', '监事', '高管')), false) AS post,
             coalesce(bool_or(position IN ('股东', '投资', '实际控制人')), false) AS inv,
             min(degree) FILTER (WHERE position IN ('法定代表人', '董事', '监事', '高管')) AS degree
      FROM e JOIN ids USING (person_key) GROUP BY 1, 2)
SELECT t.company_key, t.person_id, count(*) FILTER (WHERE o.post) AS n_posts, count(*) FILTER (WHERE o.inv) AS n_investments,
       first(o.company_key ORDER BY o.degree, o.company_key) FILTER (WHERE o.post) AS nearest_post
FROM t LEFT JOIN t o ON o.person_id = t.person_id AND o.company_key <> t.company_key GROUP BY 1, 2
