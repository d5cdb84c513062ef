-- Monthly counts per section (first letter of the industry code) and industry code, 2022-01 to 2024-03: new,
-- dissolved and relocated companies (county changed between consecutive snapshots), the active stock carried
-- forward over every month, and the companies holding the tag.
WITH s AS (SELECT * FROM survivors('20240331') WHERE industry_code IS NOT NULL),
tg AS (SELECT corp_code, found_date, cancel_date, 'section' AS level, substr(industry_code, 1, 1) AS tag FROM s
       UNION ALL SELECT corp_code, found_date, cancel_date, 'industry', industry_code FROM s),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
base AS (SELECT level, tag,
                count(DISTINCT corp_code) FILTER (WHERE date_trunc('month', found_date) < DATE '2022-01-01') AS base_new,
                count(DISTINCT corp_code) FILTER (WHERE date_trunc('month', cancel_date) < DATE '2022-01-01') AS base_gone,
                count(DISTINCT corp_code) AS n_companies
         FROM tg GROUP BY 1, 2),
fn AS (SELECT level, tag, CAST(date_trunc('month', found_date) AS DATE) AS month, count(DISTINCT corp_code) AS n FROM tg GROUP BY 1, 2, 3),
fg AS (SELECT level, tag, CAST(date_trunc('month', cancel_date) AS DATE) AS month, count(DISTINCT corp_code) AS n FROM tg GROUP BY 1, 2, 3),
mv AS (SELECT o.corp_code, DATE '2024-02-01' AS month FROM survivors('20240131') o JOIN survivors('20240229') n USING (corp_code)
       WHERE o.county_code IS DISTINCT FROM n.county_code
       UNION ALL
       SELECT o.corp_code, DATE '2024-03-01' FROM survivors('20240229') o JOIN survivors('20240331') n USING (corp_code)
       WHERE o.county_code IS DISTINCT FROM n.county_code),
rl AS (SELECT tg.level, tg.tag, mv.month, count(DISTINCT mv.corp_code) AS n FROM mv JOIN tg USING (corp_code) GROUP BY 1, 2, 3),
g AS (SELECT b.level, b.tag, m.month, b.base_new, b.base_gone, b.n_companies,
             coalesce(fn.n, 0) AS n_new, coalesce(fg.n, 0) AS n_dissolved, coalesce(rl.n, 0) AS n_relocated
      FROM base b CROSS JOIN months m
      LEFT JOIN fn ON fn.level = b.level AND fn.tag = b.tag AND fn.month = m.month
      LEFT JOIN fg ON fg.level = b.level AND fg.tag = b.tag AND fg.month = m.month
      LEFT JOIN rl ON rl.level = b.level AND rl.tag = b.tag AND rl.month = m.month)
SELECT level, tag, month, CAST(n_new AS BIGINT) AS n_new, CAST(n_dissolved AS BIGINT) AS n_dissolved,
       CAST(n_relocated AS BIGINT) AS n_relocated,
       CAST(base_new + sum(n_new) OVER w - base_gone - sum(n_dissolved) OVER w AS BIGINT) AS n_active,
       CAST(n_companies AS BIGINT) AS n_companies
FROM g WINDOW w AS (PARTITION BY level, tag ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
