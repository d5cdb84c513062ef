-- Latest revenue per company with the industry mean and interpolated median.
WITH f AS (SELECT * FROM features() WHERE revenue IS NOT NULL AND NOT isnan(revenue))
SELECT registry_id, industry_code, revenue, avg(revenue) OVER g AS group_mean, median(revenue) OVER g AS group_median
FROM f WINDOW g AS (PARTITION BY industry_code)
