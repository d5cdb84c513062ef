-- Latest business date of each dated table and the start of its trailing 12-month window.
WITH a AS (
    SELECT 'fx_payments' AS table_name, max(pay_date) AS anchor FROM fx_payments
    UNION ALL SELECT 'fx_receipts', max(rcv_date) FROM fx_receipts
    UNION ALL SELECT 'customs_lines', max(decl_date) FROM customs_lines
    UNION ALL SELECT 'acct_ledger', max(deal_date) FROM acct_ledger
    UNION ALL SELECT 'guarantees', max(sign_date) FROM guarantees)
SELECT table_name, anchor, CAST(anchor - INTERVAL 12 MONTH AS DATE) AS window_start FROM a
