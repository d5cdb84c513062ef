-- Share of goods receipts from payers that rank the company among their top five payees.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
w AS (SELECT corp_code, tx_amt_usd,
             CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM fx_receipts
      WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
        AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
totals AS (SELECT k, corp_code, sum(tx_amt_usd) AS total FROM w WHERE k IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY k ORDER BY total DESC NULLS LAST) AS r FROM totals),
agg AS (SELECT corp_code, sum(total) FILTER (WHERE r <= 5) AS top, sum(total) AS alltot FROM ranked GROUP BY 1)
SELECT s.corp_code, CASE WHEN agg.alltot IS NULL OR agg.alltot = 0 THEN NULL ELSE coalesce(agg.top, 0) / agg.alltot END AS top_buyer_share
FROM spine s LEFT JOIN agg USING (corp_code)
