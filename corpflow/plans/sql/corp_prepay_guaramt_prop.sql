-- Months whose advance payments are strictly within 0.7-1.3 of guarantees maturing the month before.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
       AND rcvpay_attr_code = 'A'),
adv AS (SELECT corp_code, CAST(date_trunc('month', pay_date) AS DATE) AS m, sum(tx_amt_usd) AS adv FROM pw GROUP BY 1, 2),
mat AS (SELECT corp_code, CAST(date_trunc('month', maturity_date) AS DATE) AS m, sum(guar_amt_usd) AS mat FROM guarantees WHERE maturity_date IS NOT NULL GROUP BY 1, 2),
hits AS (SELECT adv.corp_code, count(*) AS n FROM adv JOIN mat ON adv.corp_code = mat.corp_code AND mat.m = CAST(adv.m - INTERVAL 1 MONTH AS DATE)
         WHERE adv.adv IS NOT NULL AND mat.mat IS NOT NULL AND mat.mat > 0 AND adv.adv / mat.mat > 0.7 AND adv.adv / mat.mat < 1.3 GROUP BY 1)
SELECT s.corp_code, coalesce(hits.n, 0) AS corp_prepay_guaramt_prop FROM spine s LEFT JOIN hits USING (corp_code)
