-- Monthly new survivors and capital per province (2022-01 to 2024-03) with year-to-date and cumulative stocks.
WITH s AS (SELECT corp_code, province_code, reg_capital, CAST(date_trunc('month', found_date) AS DATE) AS month
           FROM survivors('20240331') WHERE found_date IS NOT NULL),
provinces AS (SELECT DISTINCT province_code FROM survivors('20240331')),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
spine AS (SELECT province_code, month FROM provinces, months),
f AS (SELECT province_code, month, count(DISTINCT corp_code) AS n_new, sum(coalesce(reg_capital, 0.0)) AS cap_new FROM s GROUP BY 1, 2),
g AS (SELECT spine.province_code, spine.month, coalesce(f.n_new, 0) AS n_new, coalesce(f.cap_new, 0.0) AS cap_new
      FROM spine LEFT JOIN f USING (province_code, month))
SELECT province_code, month, CAST(n_new AS BIGINT) AS n_new, cap_new,
       CAST(sum(n_new) OVER (PARTITION BY province_code, year(month) ORDER BY month) AS BIGINT) AS n_ytd,
       CAST((SELECT count(DISTINCT corp_code) FROM s WHERE s.province_code = g.province_code AND s.month <= g.month) AS BIGINT) AS n_stock
FROM g
