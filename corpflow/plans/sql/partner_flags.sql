-- Per payment of a run-snapshot company: amount over ten times registered capital, and founded within the year before.
SELECT p.rptno, p.corp_code, p.pay_date,
       CASE WHEN p.tx_amt_usd * 7.0 > 10 * s.reg_capital * 10000 THEN 1 ELSE 0 END AS over_capital,
       CASE WHEN p.pay_date BETWEEN s.found_date AND CAST(s.found_date + INTERVAL 12 MONTH AS DATE) THEN 1 ELSE 0 END AS young
FROM fx_payments p JOIN survivors('20240331') s USING (corp_code)
