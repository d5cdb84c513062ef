-- Last year's headcount per company by education and by month as JSON maps, and the total.
WITH p AS (SELECT DISTINCT * FROM job_posts
           WHERE registry_id IS NOT NULL AND pub_date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31'),
h AS (SELECT registry_id, CASE WHEN trimws(education) IS NULL OR trimws(education) = '' THEN '不限' ELSE trimws(education) END AS edu,
             strftime(pub_date, '%Y-%m') AS m, headcount(headcount_text) AS heads FROM p),
e AS (SELECT registry_id, edu, sum(heads) AS v FROM h GROUP BY 1, 2),
mo AS (SELECT registry_id, m, sum(heads) AS v FROM h GROUP BY 1, 2),
je AS (SELECT registry_id, coalesce(CAST(to_json(map(list(edu ORDER BY edu) FILTER (WHERE v <> 0), list(v ORDER BY edu) FILTER (WHERE v <> 0))) AS VARCHAR), '{}') AS by_education FROM e GROUP BY 1),
jm AS (SELECT registry_id, coalesce(CAST(to_json(map(list(m ORDER BY m) FILTER (WHERE v <> 0), list(v ORDER BY m) FILTER (WHERE v <> 0))) AS VARCHAR), '{}') AS by_month FROM mo GROUP BY 1),
t AS (SELECT registry_id, CAST(sum(heads) AS BIGINT) AS total FROM h GROUP BY 1)
SELECT registry_id, je.by_education, jm.by_month, t.total FROM t JOIN je USING (registry_id) JOIN jm USING (registry_id)
