-- Per run-snapshot company: March 2024 and all-time counts of cases, penalties, enforcement and arrears records,
-- distinct job posts and headcount, news mentions; the address before (20240229) and after; the most frequent
-- news event type (ties to the smallest) and its polarity.
WITH s AS (SELECT * FROM survivors('20240331')),
r AS (SELECT registry_id,
             count(*) FILTER (WHERE list_type IN ('court_notice', 'lost_case') AND date_trunc('month', record_date) = DATE '2024-03-01') AS cases_month,
             count(*) FILTER (WHERE list_type IN ('court_notice', 'lost_case')) AS cases_all,
             count(*) FILTER (WHERE list_type = 'penalty' AND date_trunc('month', record_date) = DATE '2024-03-01') AS penalties_month,
             count(*) FILTER (WHERE list_type = 'penalty') AS penalties_all,
             count(*) FILTER (WHERE list_type IN ('enforcement', 'default') AND date_trunc('month', record_date) = DATE '2024-03-01') AS enforcement_month,
             count(*) FILTER (WHERE list_type IN ('enforcement', 'default')) AS enforcement_all,
             count(*) FILTER (WHERE list_type = 'tax_arrears' AND date_trunc('month', record_date) = DATE '2024-03-01') AS arrears_month,
             count(*) FILTER (WHERE list_type = 'tax_arrears') AS arrears_all
      FROM adverse_records WHERE registry_id IS NOT NULL GROUP BY 1),
p AS (SELECT registry_id,
             count(*) FILTER (WHERE date_trunc('month', pub_date) = DATE '2024-03-01') AS posts_month, count(*) AS posts_all,
             coalesce(sum(headcount(headcount_text)) FILTER (WHERE date_trunc('month', pub_date) = DATE '2024-03-01'), 0) AS heads_month,
             sum(headcount(headcount_text)) AS heads_all
      FROM (SELECT DISTINCT * FROM job_posts) WHERE registry_id IS NOT NULL GROUP BY 1),
mention AS (SELECT news_id, pub_time, event_type, trimws(subject_name) AS name FROM news_items
            UNION ALL SELECT news_id, pub_time, event_type, trimws(object_name) FROM news_items),
mt AS (SELECT DISTINCT s.corp_code, m.news_id, m.pub_time, m.event_type FROM mention m JOIN s ON s.company_name = m.name),
nc AS (SELECT corp_code, count(DISTINCT news_id) FILTER (WHERE date_trunc('month', CAST(pub_time AS DATE)) = DATE '2024-03-01') AS news_month,
              count(DISTINCT news_id) AS news_all FROM mt GROUP BY 1),
tt AS (SELECT corp_code, min({'o': -n, 't': event_type}).t AS top_event_type
       FROM (SELECT corp_code, event_type, count(*) AS n FROM mt GROUP BY 1, 2) GROUP BY 1),
b AS (SELECT corp_code, address AS address_before FROM survivors('20240229'))
SELECT s.corp_code,
       CAST(coalesce(r.arrears_all, 0) AS BIGINT) AS arrears_all, CAST(coalesce(r.arrears_month, 0) AS BIGINT) AS arrears_month,
       CAST(coalesce(r.cases_all, 0) AS BIGINT) AS cases_all, CAST(coalesce(r.cases_month, 0) AS BIGINT) AS cases_month,
       CAST(coalesce(r.enforcement_all, 0) AS BIGINT) AS enforcement_all, CAST(coalesce(r.enforcement_month, 0) AS BIGINT) AS enforcement_month,
       CAST(coalesce(p.heads_all, 0) AS BIGINT) AS heads_all, CAST(coalesce(p.heads_month, 0) AS BIGINT) AS heads_month,
       CAST(coalesce(nc.news_all, 0) AS BIGINT) AS news_all, CAST(coalesce(nc.news_month, 0) AS BIGINT) AS news_month,
       CAST(coalesce(r.penalties_all, 0) AS BIGINT) AS penalties_all, CAST(coalesce(r.penalties_month, 0) AS BIGINT) AS penalties_month,
       CAST(coalesce(p.posts_all, 0) AS BIGINT) AS posts_all, CAST(coalesce(p.posts_month, 0) AS BIGINT) AS posts_month,
       b.address_before, s.address AS address_after,
       CASE WHEN b.address_before IS NOT NULL AND b.address_before IS DISTINCT FROM s.address THEN 1 ELSE 0 END AS address_changed,
       tt.top_event_type,
       CASE tt.top_event_type WHEN 'bankruptcy' THEN 'negative' WHEN 'penalty' THEN 'negative' WHEN 'lawsuit' THEN 'negative'
            WHEN 'default' THEN 'negative' WHEN 'product_recall' THEN 'negative' WHEN 'contract_win' THEN 'positive'
            WHEN 'listing' THEN 'positive' WHEN 'financing' THEN 'positive' WHEN 'merger' THEN 'neutral'
            WHEN 'executive_change' THEN 'neutral' END AS top_polarity
FROM s LEFT JOIN r ON r.registry_id = s.registry_id LEFT JOIN p ON p.registry_id = s.registry_id
LEFT JOIN nc USING (corp_code) LEFT JOIN tt USING (corp_code) LEFT JOIN b USING (corp_code)
