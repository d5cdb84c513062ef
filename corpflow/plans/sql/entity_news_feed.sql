-- News items whose trimmed subject or object equals a listed company name of the run snapshot.
WITH listed AS (SELECT DISTINCT trimws(company_name) AS company_name FROM corp_registry WHERE dt = '20240331' AND is_listed = 1),
e AS (SELECT news_id, 'subject' AS role, trimws(subject_name) AS company_name, pub_time, event_type, url FROM news_items
      UNION ALL SELECT news_id, 'object', trimws(object_name), pub_time, event_type, url FROM news_items)
SELECT DISTINCT e.news_id, e.role, e.company_name, e.pub_time, e.event_type, e.url FROM e JOIN listed USING (company_name)
