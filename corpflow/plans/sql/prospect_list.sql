-- Companies hiring in Shanghai only through their Shanghai branch: salary range and headcount by education.
WITH p AS (SELECT DISTINCT * FROM job_posts WHERE city = '上海'),
n AS (SELECT *, trimws(company_name) AS nm, ends_with(trimws(company_name), '上海分公司') AS is_branch FROM p),
c AS (SELECT *, CASE WHEN is_branch THEN left(nm, length(nm) - 5) ELSE nm END AS company,
             CASE WHEN regexp_full_match(trimws(salary_text), '([0-9]+(\.[0-9]+)?)k-([0-9]+(\.[0-9]+)?)k')
                  THEN CAST(regexp_extract(trimws(salary_text), '^([0-9]+(?:\.[0-9]+)?)k-', 1) AS DOUBLE) * 1000
                  WHEN regexp_full_match(trimws(salary_text), '([0-9]+(\.[0-9]+)?)-([0-9]+(\.[0-9]+)?)元/月')
                  THEN CAST(regexp_extract(trimws(salary_text), '^([0-9]+(?:\.[0-9]+)?)-', 1) AS DOUBLE) END AS lo,
             CASE WHEN regexp_full_match(trimws(salary_text), '([0-9]+(\.[0-9]+)?)k-([0-9]+(\.[0-9]+)?)k')
                  THEN CAST(regexp_extract(trimws(salary_text), '-([0-9]+(?:\.[0-9]+)?)k$', 1) AS DOUBLE) * 1000
                  WHEN regexp_full_match(trimws(salary_text), '([0-9]+(\.[0-9]+)?)-([0-9]+(\.[0-9]+)?)元/月')
                  THEN CAST(regexp_extract(trimws(salary_text), '-([0-9]+(?:\.[0-9]+)?)元/月$', 1) AS DOUBLE) END AS hi
      FROM n),
keep AS (SELECT company FROM c GROUP BY 1 HAVING bool_and(is_branch))
SELECT company, CASE WHEN trimws(education) IS NULL OR trimws(education) = '' THEN '不限' ELSE trimws(education) END AS education,
       min(least(lo, hi)) AS salary_min, max(greatest(lo, hi)) AS salary_max, CAST(sum(headcount(headcount_text)) AS BIGINT) AS headcount
FROM c WHERE company IN (SELECT company FROM keep) GROUP BY 1, 2
