-- Declared imports over goods-plus payments (ratio policy Z), trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
num AS (SELECT corp_code, sum(deal_amt_usd) AS v FROM cw WHERE direction = 'I' GROUP BY 1),
den AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990','121100','121110') GROUP BY 1)
SELECT s.corp_code,
       coalesce(num.v, 0) / CASE WHEN den.v IS NULL OR den.v = 0 THEN 1 ELSE den.v END AS import_fxpay_ratio
FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
