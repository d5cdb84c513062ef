-- Payment totals per company by transaction category, trailing 12 months, zero-filled.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT *, CASE WHEN tx_code IN ('121010','121020','121040','121080','121090','121990','121100','121110') THEN 'goods'
                      WHEN tx_code IN ('122010','121030') THEN 're_export'
                      WHEN tx_code LIKE '622%' THEN 'capital'
                      WHEN tx_code LIKE '2%' THEN 'services'
                      ELSE 'other' END AS cat
       FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
agg AS (SELECT corp_code,
          sum(tx_amt_usd) FILTER (WHERE cat = 'goods') AS goods, sum(tx_amt_usd) FILTER (WHERE cat = 'services') AS services,
          sum(tx_amt_usd) FILTER (WHERE cat = 'capital') AS capital, sum(tx_amt_usd) FILTER (WHERE cat = 're_export') AS re_export,
          sum(tx_amt_usd) FILTER (WHERE cat = 'other') AS other
        FROM pw GROUP BY 1)
SELECT s.corp_code, coalesce(goods, 0.0) AS goods, coalesce(services, 0.0) AS services, coalesce(capital, 0.0) AS capital,
       coalesce(re_export, 0.0) AS re_export, coalesce(other, 0.0) AS other
FROM spine s LEFT JOIN agg USING (corp_code)
