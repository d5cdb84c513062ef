-- Eight indicators on advance payments and imports, trailing 12 months.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
p AS (SELECT *, rcvpay_attr_code = 'A' AS advance FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
r AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
i AS (SELECT * FROM customs_lines WHERE direction = 'I' AND decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
pay AS (SELECT corp_code, count(DISTINCT cp_rcver_name) FILTER (WHERE advance) AS partners, sum(tx_amt_usd) FILTER (WHERE advance) AS advances,
               sum(tx_amt_usd) FILTER (WHERE advance AND tx_code LIKE '1%') AS trade_advances, sum(tx_amt_usd) FILTER (WHERE tx_code LIKE '1%') AS trade
        FROM p GROUP BY 1),
cap AS (SELECT corp_code, sum(tx_amt_usd) AS capital FROM r WHERE tx_code IN ('622011', '622012', '622013') GROUP BY 1),
imp AS (SELECT corp_code, count(DISTINCT substr(merch_code, 1, 2)) AS classes, sum(deal_amt_usd) AS total,
               sum(deal_amt_usd) FILTER (WHERE custom_trade_mode_code LIKE '%33' OR custom_trade_mode_code LIKE '%34') AS zone FROM i GROUP BY 1),
u AS (SELECT corp_code, merch_code, g_unit, deal_amt_usd / qty AS v FROM i WHERE qty > 0 AND deal_amt_usd IS NOT NULL),
dear AS (SELECT DISTINCT corp_code FROM (SELECT corp_code, merch_code, g_unit, avg(v) AS own FROM u GROUP BY 1, 2, 3)
         JOIN (SELECT merch_code, g_unit, avg(v) AS peer FROM u GROUP BY 1, 2) USING (merch_code, g_unit) WHERE own > 3 * peer),
spread AS (SELECT corp_code, var_pop(n) / avg(n) AS v FROM (
               SELECT corp_code, date_trunc('month', pay_date), count(DISTINCT rptno) AS n FROM p WHERE advance GROUP BY 1, 2) GROUP BY 1)
SELECT s.corp_code, m.reg_capital AS basic_regcap, coalesce(partners, 0) AS prepay_partner_ct, coalesce(classes, 0) AS import_category_ct,
       coalesce(zone, 0) / CASE WHEN coalesce(total, 0) = 0 THEN 1 ELSE total END AS special_import_ratio,
       (dear.corp_code IS NOT NULL)::INT AS import_higher_decleared,
       CASE WHEN advances IS NULL AND capital IS NULL OR capital = 0 THEN NULL ELSE coalesce(advances, 1) / coalesce(capital, 1) END AS corp_prepay_capinc_prop,
       CASE WHEN trade_advances IS NULL AND trade IS NULL THEN NULL
            ELSE coalesce(trade_advances, 1) / CASE WHEN trade = 0 THEN 1 ELSE coalesce(trade, 1) END END AS prepay_trade_amt_ratio,
       spread.v AS yf_prepay_ct_varicoef
FROM spine s LEFT JOIN survivors('20240331') m USING (corp_code) LEFT JOIN pay USING (corp_code) LEFT JOIN cap USING (corp_code)
LEFT JOIN imp USING (corp_code) LEFT JOIN dear USING (corp_code) LEFT JOIN spread USING (corp_code)
