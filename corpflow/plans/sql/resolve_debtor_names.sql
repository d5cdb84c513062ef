-- Guarantee debtors resolved to run-snapshot companies by name key, else an md5 surrogate for keys over 4 characters.
WITH names AS (
    SELECT upper(translate(trimws(company_name), '（）【】　', '()[] ')) AS k, min(corp_code) AS corp_match
    FROM corp_registry WHERE dt = '20240331' GROUP BY 1),
g AS (SELECT guar_id, upper(translate(trimws(debtor_name), '（）【】　', '()[] ')) AS k FROM guarantees)
SELECT g.guar_id, names.corp_match,
       CASE WHEN names.corp_match IS NOT NULL THEN 'c:' || names.corp_match
            WHEN length(g.k) > 4 THEN 'x:' || md5(g.k) END AS entity_id
FROM g LEFT JOIN names ON names.k = g.k AND names.k <> ''
