-- Goods payments over goods receipts (ratio policy N), trailing 12 months on each table.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
rw AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
den AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM rw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1)
SELECT s.corp_code,
       CASE WHEN num.v IS NULL AND den.v IS NULL THEN NULL
            WHEN coalesce(den.v, 1) = 0 THEN NULL
            ELSE coalesce(num.v, 1) / coalesce(den.v, 1) END AS corp_exp_inc_prop
FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
