-- Rebate rate of the goods on the largest export line, when one rate interval covers the whole window.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
b AS (SELECT max(decl_date) AS a, CAST(max(decl_date) - INTERVAL 12 MONTH AS DATE) AS s FROM customs_lines),
e AS (SELECT c.* FROM customs_lines c, b WHERE c.decl_date BETWEEN b.s AND b.a AND c.direction = 'E'),
top AS (SELECT corp_code, merch_code, row_number() OVER (PARTITION BY corp_code ORDER BY deal_amt_usd DESC NULLS LAST, merch_code, line_id) AS rn FROM e),
cover AS (SELECT r.goods_code, r.tax_rebate_rate,
                 row_number() OVER (PARTITION BY r.goods_code ORDER BY r.start_date DESC, r.tax_rebate_rate DESC) AS rn
          FROM rebate_rates r, b WHERE r.start_date <= b.s AND (r.end_date IS NULL OR r.end_date >= b.a)),
rate AS (SELECT top.corp_code, cover.tax_rebate_rate FROM top JOIN cover ON cover.goods_code = substr(top.merch_code, 1, 8) AND cover.rn = 1 WHERE top.rn = 1)
SELECT s.corp_code, rate.tax_rebate_rate AS export_goods_taxrate FROM spine s LEFT JOIN rate USING (corp_code)
