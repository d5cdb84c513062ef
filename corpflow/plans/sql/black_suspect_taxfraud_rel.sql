-- 1 when a recent payer of the company was ever used by a tax-fraud-listed company other than itself.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
rk AS (SELECT *, CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
       FROM fx_receipts),
listed AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id WHERE a.list_type = 'tax_fraud'),
listed_keys AS (SELECT DISTINCT k, corp_code AS holder FROM rk WHERE corp_code IN (SELECT corp_code FROM listed) AND k IS NOT NULL),
w AS (SELECT * FROM rk WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
hit AS (SELECT DISTINCT w.corp_code FROM w JOIN listed_keys l ON l.k = w.k AND l.holder <> w.corp_code)
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS black_suspect_taxfraud_rel
FROM spine s LEFT JOIN hit USING (corp_code)
