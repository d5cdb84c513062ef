-- Foreign-currency re-export payments over 200,000 with re-export receipts under 10,000.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
rw AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
p AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('122010','121030') AND tx_ccy_code <> 'CNY' GROUP BY 1),
r AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM rw WHERE tx_code IN ('122010','121030') GROUP BY 1)
SELECT s.corp_code, coalesce(p.v, 0.0) AS pay_amt, coalesce(r.v, 0.0) AS inc_amt,
       CASE WHEN coalesce(p.v, 0.0) > 200000 AND coalesce(r.v, 0.0) < 10000 THEN 1 ELSE 0 END AS entreport_no_income
FROM spine s LEFT JOIN p USING (corp_code) LEFT JOIN r USING (corp_code)
