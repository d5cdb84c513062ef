-- Six indicators on service and travel payments, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
p AS (SELECT *, tx_code LIKE '2%' AS service, coalesce(tx_code LIKE '223%', false) AS travel, upper(substr(upper(clean(cp_rcver_name)), 1, 15)) AS k,
             rcver_country_code IN ('SGP', 'VNM', 'KHM', 'MYS', 'LAO', 'MMR', 'PHL', 'MAC') AS risky
      FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
r AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
other AS (SELECT corp_code, count(*) AS n, max(tx_amt_usd) AS largest FROM p WHERE service AND risky AND NOT travel GROUP BY 1),
spread AS (SELECT corp_code, var_pop(amt) / CASE WHEN avg(amt) = 0 THEN 1 ELSE avg(amt) END AS amt, var_pop(ct) / avg(ct) AS ct FROM (
               SELECT corp_code, date_trunc('month', pay_date), sum(tx_amt_usd) AS amt, count(DISTINCT rptno) AS ct
               FROM p WHERE travel AND risky GROUP BY 1, 2) GROUP BY 1),
num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM p WHERE service GROUP BY 1),
den AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM r WHERE tx_code IN ('121010', '121020', '121040', '121080', '121090', '121990') GROUP BY 1),
owners AS (SELECT DISTINCT corp_code, substr(upper(clean(cp_payer_name)), 1, 15) AS k FROM r WHERE tx_code IN ('622011', '622012', '622013')),
own AS (SELECT corp_code, max(tx_amt_usd) AS largest FROM p JOIN owners USING (corp_code, k) WHERE service GROUP BY 1)
SELECT s.corp_code, CASE WHEN other.n IS NOT NULL THEN (other.n > 10)::INT END AS service_notravel_freq_pay,
       CASE WHEN other.n IS NOT NULL THEN coalesce(other.largest > 1000, false)::INT END AS service_nottravel_large_pay,
       spread.amt AS travel_gamble_amt_varicoef, spread.ct AS travel_gamble_ct_varicoef,
       CASE WHEN num.v IS NULL AND den.v IS NULL OR den.v = 0 THEN NULL ELSE coalesce(num.v, 1) / coalesce(den.v, 1) END AS corp_servpay_genrcv_prop,
       CASE WHEN own.corp_code IS NOT NULL THEN coalesce(own.largest > 1000, false)::INT END AS service_foreign_rel_largepay
FROM spine s LEFT JOIN other USING (corp_code) LEFT JOIN spread USING (corp_code) LEFT JOIN num USING (corp_code)
LEFT JOIN den USING (corp_code) LEFT JOIN own USING (corp_code)
