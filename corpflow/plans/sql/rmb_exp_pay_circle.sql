-- 1 when a CNY payment (trailing 12 months) is followed within 30 days by a ledger credit from the same
-- counterparty key of 0.7 to 1.3 times its amount.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
p AS (SELECT corp_code, pay_date, tx_amt_usd,
             CASE WHEN regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM fx_payments
      WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
        AND tx_ccy_code = 'CNY' AND tx_amt_usd > 0),
c AS (SELECT corp_code, deal_date, credit_amt_usd,
             CASE WHEN regexp_replace(cp_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(cp_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM acct_ledger WHERE credit_amt_usd > 0 AND acct_type = 'RMB'),
hit AS (SELECT DISTINCT p.corp_code FROM p JOIN c ON p.corp_code = c.corp_code AND p.k = c.k
        WHERE c.deal_date >= p.pay_date AND date_diff('day', p.pay_date, c.deal_date) <= 30
          AND c.credit_amt_usd / p.tx_amt_usd > 0.7 AND c.credit_amt_usd / p.tx_amt_usd < 1.3)
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS rmb_exp_pay_circle
FROM spine s LEFT JOIN hit USING (corp_code)
