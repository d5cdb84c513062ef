-- Share of re-export payments and receipts settled by wire, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
pw AS (SELECT corp_code, tx_code, settle_method_code FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
rw AS (SELECT corp_code, tx_code, settle_method_code FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
deals AS (SELECT * FROM pw WHERE tx_code IN ('122010','121030') UNION ALL SELECT * FROM rw WHERE tx_code IN ('122010','121030')),
agg AS (SELECT corp_code, count(*) FILTER (WHERE settle_method_code = 'T') AS wire, count(*) AS n FROM deals GROUP BY 1)
SELECT s.corp_code, CAST(agg.wire AS DOUBLE) / agg.n AS entreport_wire_ratio
FROM spine s LEFT JOIN agg USING (corp_code)
