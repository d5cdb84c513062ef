-- Survivors labelled by the first matching name rule, counted with capital per label and province.
WITH s AS (SELECT *, CASE
        WHEN contains(company_name, '贸易') THEN 'trade' WHEN contains(company_name, '进出口') THEN 'trade'
        WHEN contains(company_name, '物流') THEN 'logistics' WHEN contains(company_name, '供应链') THEN 'logistics'
        WHEN contains(company_name, '科技') THEN 'tech' WHEN contains(company_name, '电子') THEN 'tech'
        WHEN contains(company_name, '机械') THEN 'manufacturing' WHEN contains(company_name, '化工') THEN 'manufacturing'
        WHEN contains(company_name, '纺织') THEN 'manufacturing' ELSE 'other' END AS label
    FROM survivors('20240331'))
SELECT label, province_code, count(DISTINCT corp_code) AS n_companies, sum(coalesce(reg_capital, 0.0)) AS reg_capital_sum
FROM s GROUP BY 1, 2
