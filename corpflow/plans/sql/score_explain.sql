-- Long table of imputed values, min-max scores and risk class per company and feature.
WITH i AS (SELECT * FROM imputed()), m AS (SELECT * FROM minmax()),
u AS (
    SELECT registry_id, 'revenue' AS indicator, i.revenue AS raw, m.s_revenue AS score FROM i JOIN m USING (registry_id)
    UNION ALL SELECT registry_id, 'net_profit', i.net_profit, m.s_net_profit FROM i JOIN m USING (registry_id)
    UNION ALL SELECT registry_id, 'total_assets', i.total_assets, m.s_total_assets FROM i JOIN m USING (registry_id)
    UNION ALL SELECT registry_id, 'rd_expense', i.rd_expense, m.s_rd_expense FROM i JOIN m USING (registry_id))
SELECT registry_id, indicator, raw, score,
       CASE WHEN score < 30 THEN 'high' WHEN score < 60 THEN 'medium' ELSE 'low' END AS risk_class
FROM u
