-- Bonded-zone share of declared exports (ratio policy Z), trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
agg AS (SELECT corp_code,
               sum(deal_amt_usd) FILTER (WHERE right(custom_trade_mode_code, 2) IN ('33','34')) AS num,
               sum(deal_amt_usd) AS den
        FROM cw WHERE direction = 'E' GROUP BY 1)
SELECT s.corp_code, coalesce(agg.num, 0) / CASE WHEN agg.den IS NULL OR agg.den = 0 THEN 1 ELSE agg.den END AS special_export_ratio
FROM spine s LEFT JOIN agg USING (corp_code)
