-- Goods advance payments over declared imports (ratio policy N1), trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE rcvpay_attr_code = 'A' AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
den AS (SELECT corp_code, sum(deal_amt_usd) AS v FROM cw WHERE direction = 'I' GROUP BY 1)
SELECT s.corp_code,
       CASE WHEN num.v IS NULL AND den.v IS NULL THEN NULL
            ELSE coalesce(num.v, 1) / CASE WHEN coalesce(den.v, 1) = 0 THEN 1 ELSE coalesce(den.v, 1) END END AS import_trade_prepay_prop
FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
