-- Payments and receipts in one cleaned flow schema, one row per (direction, rptno) with the latest load.
CREATE OR REPLACE TEMP MACRO ph(x) AS CASE WHEN trimws(x) IN ('', ' ', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL ELSE x END;
WITH f AS (
    SELECT 'pay' AS direction, ph(rptno) AS rptno, ph(corp_code) AS corp_code, pay_date AS biz_date, ph(tx_code) AS tx_code,
           ph(rcvpay_attr_code) AS rcvpay_attr_code, ph(tx_ccy_code) AS tx_ccy_code, tx_amt_usd, clean(cp_rcver_name) AS cp_name,
           ph(rcver_country_code) AS country_code, ph(settle_method_code) AS settle_method_code, ph(safecode) AS safecode,
           ph(bank_code) AS bank_code, loaded_at FROM fx_payments
    UNION ALL
    SELECT 'rcv', ph(rptno), ph(corp_code), rcv_date, ph(tx_code), ph(rcvpay_attr_code), ph(tx_ccy_code), tx_amt_usd,
           clean(cp_payer_name), ph(payer_country_code), ph(settle_method_code), ph(safecode), ph(bank_code), loaded_at
    FROM fx_receipts),
g AS (SELECT * FROM f WHERE tx_code IS NOT NULL AND tx_amt_usd IS NOT NULL)
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY direction, rptno ORDER BY loaded_at DESC) AS rn FROM g) WHERE rn = 1
