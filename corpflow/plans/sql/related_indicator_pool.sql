-- Six indicators over related companies (registry companies among the parties within degree 1 or 2).
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
m AS (SELECT corp_code, registry_id, company_type FROM survivors('20240331')),
ends AS (SELECT corp_code, source_key AS k, source_degree AS d FROM party_relations WHERE source_isperson = 0
         UNION SELECT corp_code, destination_key, destination_degree FROM party_relations WHERE destination_isperson = 0),
rel AS (SELECT e.corp_code, m.corp_code AS other, min(e.d) AS d FROM ends e JOIN m ON m.registry_id = e.k
        WHERE e.d BETWEEN 1 AND 2 AND m.corp_code <> e.corp_code GROUP BY 1, 2),
p AS (SELECT * FROM fx_payments WHERE rcvpay_attr_code = 'A'),
c AS (SELECT * FROM fx_receipts WHERE tx_code IN ('622011', '622012', '622013')),
l AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
adv AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM p WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments) GROUP BY 1),
cap AS (SELECT rel.corp_code, sum(tx_amt_usd) AS v FROM rel JOIN c ON c.corp_code = other AND d = 1
        WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts) GROUP BY 1),
ex AS (SELECT corp_code, sum(deal_amt_usd) AS v FROM l WHERE direction = 'E' GROUP BY 1),
im AS (SELECT rel.corp_code, sum(deal_amt_usd) AS v FROM rel JOIN l ON l.corp_code = other WHERE direction = 'I' GROUP BY 1),
pd AS (SELECT DISTINCT corp_code, pay_date FROM p),
guar AS (SELECT rel.corp_code, min(maturity_date - pay_date) AS v
         FROM rel JOIN (SELECT DISTINCT corp_code AS other, maturity_date FROM guarantees) g ON g.other = rel.other AND d = 1
         JOIN pd ON pd.corp_code = rel.corp_code AND pay_date BETWEEN CAST(maturity_date - INTERVAL 1 MONTH AS DATE) AND maturity_date GROUP BY 1),
gap AS (SELECT rel.corp_code, min(abs(rcv_date - pay_date)) AS v
        FROM rel JOIN (SELECT DISTINCT corp_code AS other, rcv_date FROM c) g ON g.other = rel.other AND d = 1
        JOIN pd ON pd.corp_code = rel.corp_code GROUP BY 1),
re AS (SELECT corp_code FROM fx_payments WHERE tx_code IN ('122010', '121030') UNION SELECT corp_code FROM fx_receipts WHERE tx_code IN ('122010', '121030')),
ph AS (SELECT DISTINCT corp_code, clean(contact_phone) AS phone FROM corp_registry WHERE dt = '20240331' AND clean(contact_phone) IS NOT NULL),
linked AS (SELECT corp_code, other FROM rel WHERE d = 1
           UNION SELECT a.corp_code, b.corp_code FROM ph a JOIN ph b USING (phone) WHERE a.corp_code <> b.corp_code)
SELECT s.corp_code,
       CASE WHEN adv.v IS NULL AND cap.v IS NULL OR cap.v = 0 THEN NULL ELSE coalesce(adv.v, 1) / coalesce(cap.v, 1) END AS corp_rel_prepay_capinc_prop,
       coalesce(ex.v, 0) / CASE WHEN coalesce(im.v, 0) = 0 THEN 1 ELSE im.v END AS export_rel_import_ratio,
       CAST(guar.v AS INTEGER) AS prepay_rel_guar_interval, CAST(gap.v AS INTEGER) AS prepay_rel_guar_capinc_interval,
       (s.corp_code IN (SELECT linked.corp_code FROM linked JOIN re ON re.corp_code = other))::INT AS corp_rel_entreport,
       (s.corp_code IN (SELECT corp_code FROM m WHERE company_type = '国有独资'
                        UNION SELECT rel.corp_code FROM rel JOIN m ON m.corp_code = other WHERE company_type = '国有独资'))::INT AS business_type
FROM spine s LEFT JOIN adv USING (corp_code) LEFT JOIN cap USING (corp_code) LEFT JOIN ex USING (corp_code) LEFT JOIN im USING (corp_code)
LEFT JOIN guar USING (corp_code) LEFT JOIN gap USING (corp_code)
