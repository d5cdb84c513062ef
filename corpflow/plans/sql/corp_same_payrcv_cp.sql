-- 1 when one goods counterparty key is both paid by and pays the company, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT corp_code, cp_rcver_name AS n FROM fx_payments
       WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
         AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
rw AS (SELECT corp_code, cp_payer_name AS n FROM fx_receipts
       WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
         AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
pk AS (SELECT DISTINCT corp_code, CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k FROM pw),
rk AS (SELECT DISTINCT corp_code, CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k FROM rw),
hit AS (SELECT DISTINCT pk.corp_code FROM pk JOIN rk ON pk.corp_code = rk.corp_code AND pk.k = rk.k)
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_same_payrcv_cp
FROM spine s LEFT JOIN hit USING (corp_code)
