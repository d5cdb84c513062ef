-- Pass-through days and their share of active days over the trailing 12 months of the ledger.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
lw AS (SELECT * FROM acct_ledger WHERE deal_date BETWEEN CAST((SELECT max(deal_date) FROM acct_ledger) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(deal_date) FROM acct_ledger)),
daily AS (SELECT corp_code, deal_date, sum(coalesce(credit_amt_usd, 0)) AS cr, sum(coalesce(debit_amt_usd, 0)) AS db FROM lw GROUP BY 1, 2),
active AS (SELECT * FROM daily WHERE cr > 0 OR db > 0),
marked AS (SELECT a.corp_code, a.deal_date,
                  (a.cr > 0 AND a.db > 0 AND abs(a.cr - a.db) <= 1000)
                  OR coalesce(b.cr + a.cr > 0 AND b.db + a.db > 0 AND abs((b.cr + a.cr) - (b.db + a.db)) <= 1000, false) AS pass
           FROM active a LEFT JOIN active b ON b.corp_code = a.corp_code AND b.deal_date = a.deal_date - 1),
agg AS (SELECT corp_code, count(*) FILTER (WHERE pass) AS n, count(*) AS act FROM marked GROUP BY 1)
SELECT s.corp_code, coalesce(agg.n, 0) AS n_days, CAST(agg.n AS DOUBLE) / agg.act AS share
FROM spine s LEFT JOIN agg USING (corp_code)
