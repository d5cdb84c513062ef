-- 1 when the company shares a counterparty key (characters 5-20) with an underground-banking defendant.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
names AS (SELECT corp_code, cp_rcver_name AS n FROM fx_payments UNION ALL SELECT corp_code, cp_payer_name FROM fx_receipts),
keyed AS (SELECT DISTINCT corp_code,
                 CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 5, 16) END AS k
          FROM names),
keys AS (SELECT * FROM keyed WHERE k IS NOT NULL AND k <> ''),
defendants AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id WHERE a.list_type = 'underground_banking'),
hit AS (SELECT DISTINCT a.corp_code FROM keys a JOIN keys b ON a.k = b.k AND a.corp_code <> b.corp_code
        WHERE b.corp_code IN (SELECT corp_code FROM defendants))
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS suspect_illegal_rel
FROM spine s LEFT JOIN hit USING (corp_code)
