-- Distinct two-digit goods classes exported per company, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
agg AS (SELECT corp_code, count(DISTINCT substr(merch_code, 1, 2)) AS n FROM cw WHERE direction = 'E' GROUP BY 1)
SELECT s.corp_code, coalesce(agg.n, 0) AS export_goods_ct FROM spine s LEFT JOIN agg USING (corp_code)
