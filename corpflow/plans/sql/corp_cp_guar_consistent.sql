-- 1 when an advance payee equals the debtor of an own guarantee maturing within a month after the payment.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT corp_code, pay_date,
              CASE WHEN regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                   ELSE substr(upper(regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
       FROM fx_payments
       WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
         AND rcvpay_attr_code = 'A'),
g AS (SELECT corp_code, maturity_date,
             CASE WHEN regexp_replace(debtor_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(debtor_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM guarantees),
hit AS (SELECT DISTINCT pw.corp_code FROM pw JOIN g ON pw.corp_code = g.corp_code AND pw.k = g.k
        WHERE g.maturity_date BETWEEN pw.pay_date AND CAST(pw.pay_date + INTERVAL 1 MONTH AS DATE))
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_cp_guar_consistent
FROM spine s LEFT JOIN hit USING (corp_code)
