-- General-trade receipts per company over the trailing 12 months, 0 when none.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
a AS (SELECT max(rcv_date) AS a FROM fx_receipts),
w AS (SELECT r.* FROM fx_receipts r, a WHERE r.rcv_date BETWEEN CAST(a.a - INTERVAL 12 MONTH AS DATE) AND a.a)
SELECT s.corp_code,
       coalesce((SELECT sum(tx_amt_usd) FROM w WHERE w.corp_code = s.corp_code
                 AND w.tx_code IN ('121010','121020','121040','121080','121090','121990')), 0.0) AS corp_inc_amt
FROM spine s
