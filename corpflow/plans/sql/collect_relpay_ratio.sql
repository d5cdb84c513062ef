-- Own goods receipts over goods payments of self and degree-2 related companies (ratio policy Z).
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree <= 2
         UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree <= 2),
ids AS (SELECT DISTINCT registry_id, corp_code FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
related AS (SELECT ends.corp_code, ids.corp_code AS rel FROM ends JOIN ids ON ids.registry_id = ends.k
            UNION SELECT corp_code, corp_code FROM spine),
pw AS (SELECT corp_code, sum(tx_amt_usd) AS paid FROM fx_payments
       WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
         AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
den AS (SELECT related.corp_code, sum(pw.paid) AS v FROM related JOIN pw ON pw.corp_code = related.rel GROUP BY 1),
num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM fx_receipts
        WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
          AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1)
SELECT s.corp_code, coalesce(num.v, 0) / CASE WHEN den.v IS NULL OR den.v = 0 THEN 1 ELSE den.v END AS collect_relpay_ratio
FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
