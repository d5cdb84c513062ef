-- Per industry: trailing-year revenue at the latest report date, growth over one and two years, share of the section.
WITH c AS (SELECT registry_id, industry_code FROM (
               SELECT registry_id, industry_code, row_number() OVER (PARTITION BY registry_id ORDER BY corp_code) AS rn
               FROM master('20240331') WHERE registry_id IS NOT NULL) WHERE rn = 1),
b AS (SELECT registry_id, report_date, max(okv(revenue)) AS revenue FROM fin_reports GROUP BY 1, 2),
r AS (SELECT industry_code, report_date AS d, coalesce(sum(revenue), 0.0) AS v FROM b JOIN c USING (registry_id) GROUP BY 1, 2),
y AS (SELECT k, CAST((SELECT max(report_date) FROM fin_reports) - to_years(k) AS DATE) AS d FROM range(0, 3) t(k)),
s AS (SELECT i.industry_code, y.k,
             coalesce(sum(r.v) FILTER (WHERE r.d = y.d), 0.0)
             + CASE WHEN strftime(y.d, '%m%d') = '1231' THEN 0.0
                    ELSE coalesce(sum(r.v) FILTER (WHERE r.d = make_date(year(y.d) - 1, 12, 31)), 0.0)
                         - coalesce(sum(r.v) FILTER (WHERE r.d = CAST(y.d - to_years(1) AS DATE)), 0.0) END AS v
      FROM (SELECT DISTINCT industry_code FROM r) i CROSS JOIN y JOIN r ON r.industry_code IS NOT DISTINCT FROM i.industry_code GROUP BY 1, 2, y.d),
w AS (SELECT industry_code, max(v) FILTER (WHERE k = 0) AS v0, max(v) FILTER (WHERE k = 1) AS v1, max(v) FILTER (WHERE k = 2) AS v2
      FROM s GROUP BY 1)
SELECT industry_code, v0 AS revenue, CASE WHEN v1 > 0 THEN v0 / v1 END AS growth,
       CASE WHEN v2 > 0 AND v0 >= 0 THEN sqrt(v0 / v2) - 1 END AS cagr,
       CASE WHEN sum(v0) OVER g > 0 THEN v0 / sum(v0) OVER g END AS share
FROM w WINDOW g AS (PARTITION BY substr(industry_code, 1, 1))
