-- Per province: survivors and a JSON array of industry counts and shares (n desc, industry asc).
WITH s AS (SELECT * FROM survivors('20240331')),
t AS (SELECT province_code, count(DISTINCT corp_code) AS n_companies FROM s GROUP BY 1),
c AS (SELECT province_code, industry_code, count(DISTINCT corp_code) AS n FROM s GROUP BY 1, 2)
SELECT t.province_code, t.n_companies,
       CAST(to_json(list({'industry_code': c.industry_code, 'n': c.n, 'share': round_even(c.n / t.n_companies, 4)}
                         ORDER BY c.n DESC, c.industry_code)) AS VARCHAR) AS mix
FROM t JOIN c USING (province_code) GROUP BY t.province_code, t.n_companies
