-- Technology scorecard: 2023 R&D expense and intensity, revenue and R&D growth over 2022 and staff per company
-- (industry from its registry record), missing values imputed with the industry mean, min-max scaled within the
-- industry, weighted 0.3 / 0.3 / 0.2 / 0.1 / 0.1, then stretched at the 70th and 90th percentiles onto 40-60,
-- 60-80 and 80-99.
CREATE OR REPLACE TEMP MACRO sdiv(n, d) AS CASE WHEN d = 0 THEN NULL ELSE n / d END;
WITH per AS (SELECT registry_id,
                    max(revenue) FILTER (WHERE year(report_date) = 2023) AS rev,
                    max(revenue) FILTER (WHERE year(report_date) = 2022) AS rev_prev,
                    max(rd_expense) FILTER (WHERE year(report_date) = 2023) AS rd,
                    max(rd_expense) FILTER (WHERE year(report_date) = 2022) AS rd_prev,
                    CAST(max(employees) FILTER (WHERE year(report_date) = 2023) AS DOUBLE) AS employees
             FROM fin_reports WHERE report_date IN (DATE '2023-12-31', DATE '2022-12-31') GROUP BY 1),
c AS (SELECT registry_id, industry_code FROM (
          SELECT registry_id, industry_code, row_number() OVER (PARTITION BY registry_id ORDER BY corp_code) AS rn
          FROM master('20240331') WHERE registry_id IS NOT NULL) WHERE rn = 1),
f AS (SELECT per.registry_id, c.industry_code, okv(rd) AS rd_expense, okv(sdiv(rd, rev)) AS rd_intensity,
             okv(sdiv(rev - rev_prev, rev_prev)) AS revenue_growth, okv(sdiv(rd - rd_prev, rd_prev)) AS rd_growth,
             okv(employees) AS employees
      FROM per JOIN c USING (registry_id)),
i AS (SELECT registry_id, industry_code,
             coalesce(rd_expense, avg(rd_expense) OVER g, 0.0) AS rd_expense,
             coalesce(rd_intensity, avg(rd_intensity) OVER g, 0.0) AS rd_intensity,
             coalesce(revenue_growth, avg(revenue_growth) OVER g, 0.0) AS revenue_growth,
             coalesce(rd_growth, avg(rd_growth) OVER g, 0.0) AS rd_growth,
             coalesce(employees, avg(employees) OVER g, 0.0) AS employees
      FROM f WINDOW g AS (PARTITION BY industry_code)),
s AS (SELECT registry_id, industry_code,
             mm(rd_expense, min(rd_expense) OVER g, max(rd_expense) OVER g) AS s_rd_expense,
             mm(rd_intensity, min(rd_intensity) OVER g, max(rd_intensity) OVER g) AS s_rd_intensity,
             mm(revenue_growth, min(revenue_growth) OVER g, max(revenue_growth) OVER g) AS s_revenue_growth,
             mm(rd_growth, min(rd_growth) OVER g, max(rd_growth) OVER g) AS s_rd_growth,
             mm(employees, min(employees) OVER g, max(employees) OVER g) AS s_employees
      FROM i WINDOW g AS (PARTITION BY industry_code)),
t AS (SELECT *, s_rd_expense * 0.3 + s_rd_intensity * 0.3 + s_revenue_growth * 0.2 + s_rd_growth * 0.1 + s_employees * 0.1 AS total FROM s),
p AS (SELECT quantile_cont(total, 0.7) AS p70, quantile_cont(total, 0.9) AS p90 FROM t),
seg AS (SELECT t.*, CASE WHEN total <= p70 THEN 0 WHEN total < p90 THEN 1 ELSE 2 END AS sg FROM t, p),
r AS (SELECT *, min(total) OVER (PARTITION BY sg) AS lo, max(total) OVER (PARTITION BY sg) AS hi,
             CASE sg WHEN 0 THEN 40.0 WHEN 1 THEN 60.0 ELSE 80.0 END AS tlo,
             CASE sg WHEN 0 THEN 60.0 WHEN 1 THEN 80.0 ELSE 99.0 END AS thi FROM seg)
SELECT registry_id, industry_code, s_rd_expense, s_rd_intensity, s_revenue_growth, s_rd_growth, s_employees, total,
       CASE WHEN hi = lo THEN tlo ELSE tlo + (total - lo) * (thi - tlo) / (hi - lo) END AS stretched
FROM r
