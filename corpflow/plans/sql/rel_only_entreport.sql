-- 1 when a degree-1 related or phone-sharing company has only re-export flows in the trailing windows.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
flows AS (SELECT corp_code, tx_code FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
          UNION ALL
          SELECT corp_code, tx_code FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
only_re AS (SELECT corp_code FROM flows GROUP BY 1 HAVING bool_and(coalesce(tx_code IN ('122010','121030'), false))),
snap AS (SELECT * FROM corp_registry WHERE dt = '20240331'),
ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
         UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
by_rel AS (SELECT DISTINCT e.corp_code, s.corp_code AS linked FROM ends e JOIN snap s ON s.registry_id = e.k),
phones AS (SELECT DISTINCT corp_code, regexp_replace(contact_phone, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS ph FROM snap),
phones2 AS (SELECT * FROM phones WHERE ph IS NOT NULL AND ph NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')),
by_phone AS (SELECT DISTINCT a.corp_code, b.corp_code AS linked FROM phones2 a JOIN phones2 b ON a.ph = b.ph),
linked AS (SELECT * FROM by_rel UNION SELECT * FROM by_phone),
hit AS (SELECT DISTINCT corp_code FROM linked WHERE linked <> corp_code AND linked IN (SELECT corp_code FROM only_re))
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS rel_only_entreport
FROM spine s LEFT JOIN hit USING (corp_code)
