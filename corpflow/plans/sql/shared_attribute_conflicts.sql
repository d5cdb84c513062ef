-- Phones, emails and addresses of the run snapshot held by two or more companies: all holders but the smallest.
WITH h AS (
    SELECT DISTINCT 'contact_phone' AS attr, clean(contact_phone) AS value, corp_code FROM corp_registry WHERE dt = '20240331'
    UNION SELECT DISTINCT 'email', clean(email), corp_code FROM corp_registry WHERE dt = '20240331'
    UNION SELECT DISTINCT 'address', clean(address), corp_code FROM corp_registry WHERE dt = '20240331'),
g AS (SELECT attr, value, count(DISTINCT corp_code) AS n_holders, min(corp_code) AS first_holder
      FROM h WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT corp_code) >= 2)
SELECT h.attr, h.value, h.corp_code, g.n_holders, g.first_holder
FROM h JOIN g USING (attr, value) WHERE h.corp_code <> g.first_holder
