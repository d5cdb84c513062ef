-- Every party named in records, news, guarantees and notices: registry company, kind and the facts that name it.
WITH named AS (
    SELECT 'a' AS src, record_id AS id, unnest(string_split_regex(party_names, '[、;；，,]')) AS name FROM adverse_records
    UNION ALL SELECT 'n', news_id, subject_name FROM news_items
    UNION ALL SELECT 'n', news_id, object_name FROM news_items
    UNION ALL SELECT 'g', guar_id, debtor_name FROM guarantees
    UNION ALL SELECT 'g', guar_id, creditor_name FROM guarantees
    UNION ALL SELECT 'p', notice_id, company_name FROM public_notices
    UNION ALL SELECT 'p', notice_id, unnest(string_split(partner_name, '、')) FROM public_notices),
keyed AS (SELECT src, id, upper(translate(clean(name), '（）【】　', '()[] ')) AS party FROM named WHERE clean(name) IS NOT NULL),
reg AS (SELECT upper(translate(trimws(company_name), '（）【】　', '()[] ')) AS party, min(corp_code) AS corp_code
        FROM corp_registry WHERE dt = '20240331' GROUP BY 1),
fr AS (SELECT DISTINCT upper(left(clean(frname), 1)) AS c FROM corp_registry WHERE dt = '20240331' AND clean(frname) IS NOT NULL)
SELECT k.party, any_value(reg.corp_code) AS corp_code,
       CASE WHEN any_value(reg.corp_code) IS NOT NULL THEN 0
            WHEN length(k.party) BETWEEN 2 AND 3 AND left(k.party, 1) IN (SELECT c FROM fr) THEN 1 ELSE 2 END AS kind,
       count(DISTINCT id) FILTER (WHERE src = 'a') AS n_adverse, count(DISTINCT id) FILTER (WHERE src = 'n') AS n_news,
       count(DISTINCT id) FILTER (WHERE src = 'g') AS n_guarantees, count(DISTINCT id) FILTER (WHERE src = 'p') AS n_notices
FROM keyed k LEFT JOIN reg USING (party) GROUP BY k.party
