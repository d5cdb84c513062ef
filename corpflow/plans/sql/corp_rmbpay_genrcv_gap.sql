-- Mean days from the latest strictly earlier CNY payment to each goods receipt, trailing windows.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT corp_code, pay_date FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
       AND tx_ccy_code = 'CNY'),
rw AS (SELECT corp_code, rcv_date FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
       AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
gaps AS (SELECT rw.corp_code, date_diff('day', (SELECT max(pay_date) FROM pw WHERE pw.corp_code = rw.corp_code AND pw.pay_date < rw.rcv_date), rw.rcv_date) AS gap FROM rw),
agg AS (SELECT corp_code, avg(gap) AS v FROM gaps WHERE gap IS NOT NULL GROUP BY 1)
SELECT s.corp_code, CAST(agg.v AS DOUBLE) AS corp_rmbpay_genrcv_gap FROM spine s LEFT JOIN agg USING (corp_code)
