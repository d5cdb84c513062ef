-- Investment attraction: value modules (talent: last-year headcount; research: R&D expense; reputation: fewer adverse
-- records) and feasibility modules (market: industry 2023 year-end revenue and its growth over 2022; margin;
-- investment: investees), features imputed with the industry mean and min-max scaled within the industry, module
-- min-max within the industry, weighted 0.4 / 0.3 / 0.3 each; score = mean of the two totals; position by
-- descending score (ties by registry_id), tier A to 1,000, B to 10,000, else C.
CREATE OR REPLACE TEMP MACRO sdiv(n, d) AS CASE WHEN d = 0 THEN NULL ELSE n / d END;
WITH c AS (SELECT registry_id, industry_code FROM (
               SELECT registry_id, industry_code, row_number() OVER (PARTITION BY registry_id ORDER BY corp_code) AS rn
               FROM master('20240331') WHERE registry_id IS NOT NULL) WHERE rn = 1),
h AS (SELECT registry_id, CAST(sum(headcount(headcount_text)) AS DOUBLE) AS heads FROM (SELECT DISTINCT * FROM job_posts)
      WHERE registry_id IS NOT NULL AND pub_date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31' GROUP BY 1),
e AS (SELECT DISTINCT source_key, destination_key FROM party_relations WHERE position IN ('股东', '投资')),
ni AS (SELECT source_key AS registry_id, count(*) AS n FROM e GROUP BY 1),
ye AS (SELECT registry_id, report_date, max(revenue) AS revenue FROM fin_reports
       WHERE report_date IN (DATE '2023-12-31', DATE '2022-12-31') GROUP BY 1, 2),
mk AS (SELECT c.industry_code, sum(ye.revenue) FILTER (WHERE year(ye.report_date) = 2023) AS market_size,
              sum(ye.revenue) FILTER (WHERE year(ye.report_date) = 2022) AS prev
       FROM ye JOIN c USING (registry_id) GROUP BY 1),
ad AS (SELECT registry_id, count(*) AS n_records FROM adverse_records WHERE registry_id IS NOT NULL GROUP BY 1),
f AS (SELECT l.registry_id, c.industry_code, coalesce(h.heads, 0.0) AS heads, okv(l.rd_expense) AS rd_expense,
             -CAST(coalesce(ad.n_records, 0) AS DOUBLE) AS clean, okv(mk.market_size) AS market_size,
             okv(sdiv(mk.market_size - mk.prev, mk.prev)) AS market_growth, okv(sdiv(l.net_profit, l.revenue)) AS margin,
             CAST(coalesce(ni.n, 0) AS DOUBLE) AS n_investees
      FROM latest_reports() l JOIN c USING (registry_id) LEFT JOIN h USING (registry_id) LEFT JOIN ni USING (registry_id)
      LEFT JOIN mk ON mk.industry_code = c.industry_code LEFT JOIN ad USING (registry_id)),
i AS (SELECT registry_id, industry_code,
             coalesce(heads, avg(heads) OVER g, 0.0) AS heads, coalesce(rd_expense, avg(rd_expense) OVER g, 0.0) AS rd_expense,
             coalesce(clean, avg(clean) OVER g, 0.0) AS clean, coalesce(market_size, avg(market_size) OVER g, 0.0) AS market_size,
             coalesce(market_growth, avg(market_growth) OVER g, 0.0) AS market_growth,
             coalesce(margin, avg(margin) OVER g, 0.0) AS margin, coalesce(n_investees, avg(n_investees) OVER g, 0.0) AS n_investees
      FROM f WINDOW g AS (PARTITION BY industry_code)),
s AS (SELECT registry_id, industry_code,
             mm(heads, min(heads) OVER g, max(heads) OVER g) AS s_heads,
             mm(rd_expense, min(rd_expense) OVER g, max(rd_expense) OVER g) AS s_rd_expense,
             mm(clean, min(clean) OVER g, max(clean) OVER g) AS s_clean,
             mm(market_size, min(market_size) OVER (), max(market_size) OVER ()) AS s_market_size,
             mm(market_growth, min(market_growth) OVER (), max(market_growth) OVER ()) AS s_market_growth,
             mm(margin, min(margin) OVER g, max(margin) OVER g) AS s_margin,
             mm(n_investees, min(n_investees) OVER g, max(n_investees) OVER g) AS s_n_investees
      FROM i WINDOW g AS (PARTITION BY industry_code)),
m AS (SELECT registry_id, industry_code, s_heads AS talent, s_rd_expense AS research, s_clean AS reputation,
             (s_market_size + s_market_growth) / 2 AS market, s_margin AS margin, s_n_investees AS investment FROM s),
ms AS (SELECT registry_id,
              mm(talent, min(talent) OVER g, max(talent) OVER g) * 0.4 + mm(research, min(research) OVER g, max(research) OVER g) * 0.3
                + mm(reputation, min(reputation) OVER g, max(reputation) OVER g) * 0.3 AS value_score,
              mm(market, min(market) OVER (), max(market) OVER ()) * 0.4 + mm(margin, min(margin) OVER (), max(margin) OVER ()) * 0.3
                + mm(investment, min(investment) OVER (), max(investment) OVER ()) * 0.3 AS feasibility_score
       FROM m WINDOW g AS (PARTITION BY industry_code)),
sc AS (SELECT *, (value_score + feasibility_score) / 2 AS score FROM ms),
pos AS (SELECT *, row_number() OVER (ORDER BY score DESC, registry_id) AS rn FROM sc)
SELECT registry_id, value_score, feasibility_score, score, rn AS position,
       CASE WHEN rn <= 1000 THEN 'A' WHEN rn <= 10000 THEN 'B' ELSE 'C' END AS tier
FROM pos
