-- News items whose subject or object is a company of the ego networks, merged by (type, subject, object) with
-- distinct-URL heat, first and last time and polarity; the subject's listing flag and nearest listed root.
WITH ends AS (SELECT corp_code, trimws(source_name) AS name, source_degree AS degree FROM party_relations WHERE source_isperson = 0
              UNION ALL SELECT corp_code, trimws(destination_name), destination_degree FROM party_relations WHERE destination_isperson = 0),
known AS (SELECT DISTINCT name FROM ends),
n AS (SELECT news_id, url, pub_time, event_type, trimws(subject_name) AS subject, clean(object_name) AS object FROM news_items),
t AS (SELECT DISTINCT * FROM n WHERE subject IN (SELECT name FROM known) OR object IN (SELECT name FROM known)),
m AS (SELECT event_type, subject, object, count(DISTINCT url) AS heat, count(DISTINCT news_id) AS n_items,
             min(pub_time) AS first_time, max(pub_time) AS last_time FROM t GROUP BY 1, 2, 3),
listed AS (SELECT DISTINCT trimws(company_name) AS subject FROM corp_registry WHERE dt = '20240331' AND is_listed = 1),
roots AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331' AND is_listed = 1),
near AS (SELECT name AS subject, min({'d': degree, 'c': corp_code}) AS b FROM ends WHERE corp_code IN (SELECT corp_code FROM roots) GROUP BY 1)
SELECT m.event_type, m.subject, m.object, m.heat, m.n_items, m.first_time, m.last_time,
       CASE m.event_type WHEN 'bankruptcy' THEN 'negative' WHEN 'penalty' THEN 'negative' WHEN 'lawsuit' THEN 'negative'
            WHEN 'default' THEN 'negative' WHEN 'product_recall' THEN 'negative' WHEN 'contract_win' THEN 'positive'
            WHEN 'listing' THEN 'positive' WHEN 'financing' THEN 'positive' ELSE 'neutral' END AS polarity,
       CASE WHEN l.subject IS NULL THEN 0 ELSE 1 END AS subject_listed, near.b.c AS nearest_listed, near.b.d AS nearest_degree
FROM m LEFT JOIN listed l ON l.subject = m.subject LEFT JOIN near ON near.subject = m.subject
