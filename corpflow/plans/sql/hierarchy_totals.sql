-- Receipts of March 2024 of run-snapshot companies, totalled per county, per province and overall.
WITH r AS (SELECT x.corp_code, x.tx_amt_usd, s.county_code, s.province_code
           FROM fx_receipts x JOIN survivors('20240331') s USING (corp_code)
           WHERE x.rcv_date >= DATE '2024-03-01' AND x.rcv_date < DATE '2024-04-01'),
u AS (SELECT 'county' AS level, county_code AS member, corp_code, tx_amt_usd FROM r
      UNION ALL SELECT 'province', province_code, corp_code, tx_amt_usd FROM r
      UNION ALL SELECT 'all', 'ALL', corp_code, tx_amt_usd FROM r)
SELECT level, member, count(DISTINCT corp_code) AS n_companies, sum(tx_amt_usd) AS amount
FROM u WHERE member IS NOT NULL GROUP BY 1, 2
