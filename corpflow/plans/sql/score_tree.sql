-- Financial scorecard: module means of the min-max scores (scale: revenue and total assets; profit: net profit;
-- innovation: R&D expense), each module min-max scaled within the industry, total weighted 0.4 / 0.35 / 0.25.
WITH m AS (SELECT registry_id, industry_code,
                  (coalesce(s_revenue, 0.0) + coalesce(s_total_assets, 0.0)) / 2 AS scale,
                  coalesce(s_net_profit, 0.0) AS profit, coalesce(s_rd_expense, 0.0) AS innovation
           FROM minmax()),
s AS (SELECT registry_id, industry_code,
             mm(scale, min(scale) OVER g, max(scale) OVER g) AS m_scale,
             mm(profit, min(profit) OVER g, max(profit) OVER g) AS m_profit,
             mm(innovation, min(innovation) OVER g, max(innovation) OVER g) AS m_innovation
      FROM m WINDOW g AS (PARTITION BY industry_code))
SELECT registry_id, industry_code, m_scale, m_profit, m_innovation,
       m_scale * 0.4 + m_profit * 0.35 + m_innovation * 0.25 AS total
FROM s
