-- Investment value scorecard: latest-report financials, last-year hiring and ownership-network counts per company,
-- imputed with the industry mean, min-max scaled within the industry; five modules (scale, profitability,
-- staffing, network, research) as indicator means, module min-max within the industry, weighted total
-- (0.25 / 0.25 / 0.2 / 0.15 / 0.15) and the industry mean total.
CREATE OR REPLACE TEMP MACRO sdiv(n, d) AS CASE WHEN d = 0 THEN NULL ELSE n / d END;
WITH c AS (SELECT registry_id, industry_code FROM (
               SELECT registry_id, industry_code, row_number() OVER (PARTITION BY registry_id ORDER BY corp_code) AS rn
               FROM master('20240331') WHERE registry_id IS NOT NULL) WHERE rn = 1),
h AS (SELECT registry_id, CAST(sum(headcount(headcount_text)) AS DOUBLE) AS heads FROM (SELECT DISTINCT * FROM job_posts)
      WHERE registry_id IS NOT NULL AND pub_date BETWEEN DATE '2023-03-31' AND DATE '2024-03-31' GROUP BY 1),
e AS (SELECT DISTINCT source_key, destination_key FROM party_relations WHERE position IN ('股东', '投资')),
ni AS (SELECT source_key AS registry_id, count(*) AS n FROM e GROUP BY 1),
nh AS (SELECT destination_key AS registry_id, count(*) AS n FROM e GROUP BY 1),
f AS (SELECT l.registry_id, c.industry_code, okv(l.revenue) AS revenue, okv(l.total_assets) AS total_assets,
             okv(l.net_profit) AS net_profit, okv(sdiv(l.net_profit, l.revenue)) AS margin,
             okv(CAST(l.employees AS DOUBLE)) AS employees, coalesce(h.heads, 0.0) AS heads,
             CAST(coalesce(ni.n, 0) AS DOUBLE) AS n_investees, CAST(coalesce(nh.n, 0) AS DOUBLE) AS n_holders,
             okv(l.rd_expense) AS rd_expense
      FROM latest_reports() l JOIN c USING (registry_id) LEFT JOIN h USING (registry_id)
      LEFT JOIN ni USING (registry_id) LEFT JOIN nh USING (registry_id)),
i AS (SELECT registry_id, industry_code,
             coalesce(revenue, avg(revenue) OVER g, 0.0) AS revenue, coalesce(total_assets, avg(total_assets) OVER g, 0.0) AS total_assets,
             coalesce(net_profit, avg(net_profit) OVER g, 0.0) AS net_profit, coalesce(margin, avg(margin) OVER g, 0.0) AS margin,
             coalesce(employees, avg(employees) OVER g, 0.0) AS employees, coalesce(heads, avg(heads) OVER g, 0.0) AS heads,
             coalesce(n_investees, avg(n_investees) OVER g, 0.0) AS n_investees, coalesce(n_holders, avg(n_holders) OVER g, 0.0) AS n_holders,
             coalesce(rd_expense, avg(rd_expense) OVER g, 0.0) AS rd_expense
      FROM f WINDOW g AS (PARTITION BY industry_code)),
s AS (SELECT registry_id, industry_code,
             mm(revenue, min(revenue) OVER g, max(revenue) OVER g) AS s_revenue,
             mm(total_assets, min(total_assets) OVER g, max(total_assets) OVER g) AS s_total_assets,
             mm(net_profit, min(net_profit) OVER g, max(net_profit) OVER g) AS s_net_profit,
             mm(margin, min(margin) OVER g, max(margin) OVER g) AS s_margin,
             mm(employees, min(employees) OVER g, max(employees) OVER g) AS s_employees,
             mm(heads, min(heads) OVER g, max(heads) OVER g) AS s_heads,
             mm(n_investees, min(n_investees) OVER g, max(n_investees) OVER g) AS s_n_investees,
             mm(n_holders, min(n_holders) OVER g, max(n_holders) OVER g) AS s_n_holders,
             mm(rd_expense, min(rd_expense) OVER g, max(rd_expense) OVER g) AS s_rd_expense
      FROM i WINDOW g AS (PARTITION BY industry_code)),
m AS (SELECT registry_id, industry_code, (s_revenue + s_total_assets) / 2 AS scale, (s_net_profit + s_margin) / 2 AS profitability,
             (s_employees + s_heads) / 2 AS staffing, (s_n_investees + s_n_holders) / 2 AS network, s_rd_expense AS research FROM s),
ms AS (SELECT registry_id, industry_code,
              mm(scale, min(scale) OVER g, max(scale) OVER g) AS m_scale,
              mm(profitability, min(profitability) OVER g, max(profitability) OVER g) AS m_profitability,
              mm(staffing, min(staffing) OVER g, max(staffing) OVER g) AS m_staffing,
              mm(network, min(network) OVER g, max(network) OVER g) AS m_network,
              mm(research, min(research) OVER g, max(research) OVER g) AS m_research
       FROM m WINDOW g AS (PARTITION BY industry_code)),
t AS (SELECT *, m_scale * 0.25 + m_profitability * 0.25 + m_staffing * 0.2 + m_network * 0.15 + m_research * 0.15 AS total FROM ms)
SELECT registry_id, industry_code, m_scale, m_profitability, m_staffing, m_network, m_research, total,
       avg(total) OVER (PARTITION BY industry_code) AS industry_mean
FROM t
