-- Share of receipts from wire payers serving more than 10 companies, and a flag above one half.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
w AS (SELECT corp_code, tx_amt_usd, settle_method_code = 'T' AS wire,
             CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM fx_receipts
      WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
wide AS (SELECT k FROM w WHERE wire AND k IS NOT NULL GROUP BY k HAVING count(DISTINCT corp_code) > 10),
agg AS (SELECT corp_code, sum(tx_amt_usd) FILTER (WHERE wire AND k IN (SELECT k FROM wide)) AS num, sum(tx_amt_usd) AS den FROM w GROUP BY 1),
shares AS (SELECT corp_code, CASE WHEN den IS NULL OR den = 0 THEN NULL ELSE coalesce(num, 0) / den END AS share FROM agg)
SELECT s.corp_code, shares.share, CASE WHEN shares.share > 0.5 THEN 1 ELSE 0 END AS same_foreign_partner
FROM spine s LEFT JOIN shares USING (corp_code)
