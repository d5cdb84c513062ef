-- Members, hiring, patents and industries of every park in 2024-03.
WITH c AS (SELECT registry_id, arg_min(industry_code, corp_code) AS industry_code, arg_min(is_active, corp_code) AS is_active
           FROM master('20240331') WHERE registry_id IS NOT NULL GROUP BY 1),
m AS (SELECT park_name, registry_id, industry_code, coalesce(bool_or(tag = 'key'), false) AS k, coalesce(bool_or(tag = 'unicorn'), false) AS u,
             coalesce(bool_or(tag = 'gazelle'), false) AS g
      FROM park_members JOIN c USING (registry_id) WHERE is_active = 1 GROUP BY 1, 2, 3),
h AS (SELECT park_name, sum(headcount(headcount_text)) FILTER (WHERE pub_date >= DATE '2024-03-01') AS month, sum(headcount(headcount_text)) AS year
      FROM m JOIN (SELECT DISTINCT * FROM job_posts) USING (registry_id) WHERE pub_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY 1),
i AS (SELECT park_name, count(DISTINCT right_code) AS patents, count(DISTINCT right_code) FILTER (WHERE right_type = '发明专利') AS inventions,
             count(DISTINCT right_code) FILTER (WHERE right_type = '实用新型') AS utilities
      FROM m JOIN ip_rights USING (registry_id)
      WHERE right_type IN ('发明专利', '实用新型', '外观设计') AND pub_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY 1),
x AS (SELECT park_name, '{' || string_agg('"' || industry_code || '":' || n, ',' ORDER BY industry_code) || '}' AS industries
      FROM (SELECT park_name, industry_code, count(*) AS n FROM m WHERE industry_code IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
t AS (SELECT park_name, count(*) AS n_companies, sum(k::INT) AS n_key, sum(u::INT) AS n_unicorn, sum(g::INT) AS n_gazelle FROM m GROUP BY 1)
SELECT t.*, coalesce(month, 0) AS recruit_month, coalesce(year, 0) AS recruit_year, coalesce(patents, 0) AS patents,
       coalesce(inventions, 0) AS inventions, coalesce(utilities, 0) AS utilities, coalesce(industries, '{}') AS industries
FROM t LEFT JOIN h USING (park_name) LEFT JOIN i USING (park_name) LEFT JOIN x USING (park_name)
