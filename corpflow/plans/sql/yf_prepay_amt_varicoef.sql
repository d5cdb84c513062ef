-- Population variance over mean of monthly goods advance payments, over active months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
monthly AS (SELECT corp_code, date_trunc('month', pay_date) AS m, sum(tx_amt_usd) AS total
            FROM pw WHERE rcvpay_attr_code = 'A' AND tx_code IN ('121010','121020','121040','121080','121090','121990')
            GROUP BY 1, 2 HAVING sum(tx_amt_usd) IS NOT NULL),
agg AS (SELECT corp_code, CASE WHEN avg(total) = 0 THEN NULL ELSE var_pop(total) / avg(total) END AS v FROM monthly GROUP BY 1)
SELECT s.corp_code, agg.v AS yf_prepay_amt_varicoef FROM spine s LEFT JOIN agg USING (corp_code)
