-- 1 when the company's mean export unit value for a goods code and unit exceeds 3 times the mean of all lines.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
l AS (SELECT corp_code, merch_code, g_unit, deal_amt_usd / qty AS uv FROM customs_lines
      WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)
        AND direction = 'E' AND qty > 0 AND deal_amt_usd IS NOT NULL),
peer AS (SELECT merch_code, g_unit, avg(uv) AS pm FROM l GROUP BY 1, 2),
own AS (SELECT corp_code, merch_code, g_unit, avg(uv) AS om FROM l GROUP BY 1, 2, 3),
hit AS (SELECT DISTINCT corp_code FROM own JOIN peer USING (merch_code, g_unit) WHERE om > 3 * pm)
SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS export_higher_decleared
FROM spine s LEFT JOIN hit USING (corp_code)
