-- Imputed revenue standardised within the industry; single-row or constant groups pass through.
SELECT registry_id,
       CASE WHEN stddev_samp(revenue) OVER g IS NULL OR stddev_samp(revenue) OVER g = 0 THEN revenue
            ELSE (revenue - avg(revenue) OVER g) / stddev_samp(revenue) OVER g END AS z_revenue
FROM imputed() WINDOW g AS (PARTITION BY industry_code)
