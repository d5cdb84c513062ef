-- Share of advance payments through a bank region other than the company's (ratio policy N1, zero counts as NULL).
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
region AS (SELECT corp_code, min(substr(province_code, 1, 2)) AS region FROM corp_registry WHERE dt = '20240331' GROUP BY 1),
pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
       AND rcvpay_attr_code = 'A'),
agg AS (SELECT pw.corp_code, nullif(count(*) FILTER (WHERE substr(pw.safecode, 1, 2) <> region.region), 0) AS num, nullif(count(*), 0) AS den
        FROM pw JOIN region USING (corp_code) GROUP BY 1)
SELECT s.corp_code,
       CASE WHEN agg.num IS NULL AND agg.den IS NULL THEN NULL
            ELSE CAST(coalesce(agg.num, 1) AS DOUBLE) / CASE WHEN coalesce(agg.den, 1) = 0 THEN 1 ELSE coalesce(agg.den, 1) END END AS prepay_elsewhere_ratio
FROM spine s LEFT JOIN agg USING (corp_code)
