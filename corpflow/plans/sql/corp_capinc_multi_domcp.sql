-- 1 when a capital payer key of the company funds more than three companies, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
w AS (SELECT corp_code,
             CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                  ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
      FROM fx_receipts
      WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
        AND tx_code IN ('622011','622012','622013')),
wide AS (SELECT k FROM w WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT corp_code) > 3),
hit AS (SELECT DISTINCT corp_code FROM w WHERE k IN (SELECT k FROM wide))
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_capinc_multi_domcp
FROM spine s LEFT JOIN hit USING (corp_code)
