-- Development index: five pillars of points (background: capital rank 5, listed 10, branch rank 5; hiring: graduate
-- share 10, headcount rank 5; innovation: R&D over revenue 10; capital: listed 15; risk: three clean flags 2.5 each
-- and a descending adverse-record rank 5), each scaled to its maximum, weighted 25/15/20/20/20, then a global
-- mean-rank percentile. Ranks are mean-rank percents with NULL as 0.
CREATE OR REPLACE TEMP MACRO sdiv(n, d) AS CASE WHEN d = 0 THEN NULL ELSE n / d END;
WITH m AS (SELECT corp_code, registry_id, company_name, reg_capital, is_listed, on_penalty, on_default, on_negative_list
           FROM master('20240331')),
h AS (SELECT registry_id, sum(headcount(headcount_text)) AS heads,
             sum(CASE WHEN clean(education) IN ('本科', '硕士', '博士') THEN 1 ELSE 0 END) / count(*) AS graduate_share
      FROM (SELECT DISTINCT * FROM job_posts)
      WHERE registry_id IS NOT NULL AND pub_date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31' GROUP BY 1),
bp AS (SELECT DISTINCT trim(company_name) AS name, city FROM job_posts),
b AS (SELECT substr(name, 1, length(name) - length(city) - 3) AS company_name, count(DISTINCT name) AS n_branches
      FROM bp WHERE ends_with(name, '分公司') AND ends_with(name, city || '分公司') GROUP BY 1),
l AS (SELECT registry_id, revenue, rd_expense FROM latest_reports()),
a AS (SELECT registry_id, count(*) AS n_records FROM adverse_records WHERE registry_id IS NOT NULL GROUP BY 1),
r AS (SELECT m.*, h.heads, h.graduate_share, b.n_branches, l.revenue, l.rd_expense, a.n_records,
             coalesce(CAST(m.reg_capital AS DOUBLE), 0.0) AS x_cap, coalesce(CAST(b.n_branches AS DOUBLE), 0.0) AS x_br,
             coalesce(CAST(h.heads AS DOUBLE), 0.0) AS x_heads, -coalesce(CAST(a.n_records AS DOUBLE), 0.0) AS x_case
      FROM m LEFT JOIN h USING (registry_id) LEFT JOIN b USING (company_name) LEFT JOIN l USING (registry_id)
      LEFT JOIN a USING (registry_id)),
mids AS (SELECT *,
                rank() OVER (ORDER BY x_cap) + (count(*) OVER (PARTITION BY x_cap) - 1) / 2.0 AS mid_cap,
                rank() OVER (ORDER BY x_br) + (count(*) OVER (PARTITION BY x_br) - 1) / 2.0 AS mid_br,
                rank() OVER (ORDER BY x_heads) + (count(*) OVER (PARTITION BY x_heads) - 1) / 2.0 AS mid_heads,
                rank() OVER (ORDER BY x_case) + (count(*) OVER (PARTITION BY x_case) - 1) / 2.0 AS mid_case
         FROM r),
p AS (SELECT corp_code,
             CAST(mid_cap / max(mid_cap) OVER () * 5 + coalesce(is_listed, 0) * 10 + mid_br / max(mid_br) OVER () * 5 AS DOUBLE) AS background,
             CAST(coalesce(graduate_share, 0.0) * 10 + mid_heads / max(mid_heads) OVER () * 5 AS DOUBLE) AS hiring,
             CAST(greatest(least(coalesce(okv(sdiv(rd_expense, revenue)), 0.0), 1.0), 0.0) * 10 AS DOUBLE) AS innovation,
             CAST(coalesce(is_listed, 0) * 15.0 AS DOUBLE) AS capital,
             CAST(((1 - on_penalty) + (1 - on_default) + (1 - on_negative_list)) * 2.5 + mid_case / max(mid_case) OVER () * 5 AS DOUBLE) AS risk
      FROM mids),
i AS (SELECT *, coalesce(sdiv(background * 100.0, max(background) OVER ()), 0.0) * 0.25
                + coalesce(sdiv(hiring * 100.0, max(hiring) OVER ()), 0.0) * 0.15
                + coalesce(sdiv(innovation * 100.0, max(innovation) OVER ()), 0.0) * 0.2
                + coalesce(sdiv(capital * 100.0, max(capital) OVER ()), 0.0) * 0.2
                + coalesce(sdiv(risk * 100.0, max(risk) OVER ()), 0.0) * 0.2 AS "index" FROM p),
j AS (SELECT *, rank() OVER (ORDER BY "index") + (count(*) OVER (PARTITION BY "index") - 1) / 2.0 AS mid FROM i)
SELECT corp_code, background, hiring, innovation, capital, risk, "index", mid / max(mid) OVER () AS pct FROM j
