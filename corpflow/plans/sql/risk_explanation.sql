-- Raw value and points of nineteen risk indicators per company.
WITH m AS (SELECT * FROM master('20240331')),
h AS (SELECT attr, value, count(DISTINCT corp_code) AS n FROM (
          SELECT 'phone' AS attr, clean(contact_phone) AS value, corp_code FROM corp_registry WHERE dt = '20240331'
          UNION ALL SELECT 'email', clean(email), corp_code FROM corp_registry WHERE dt = '20240331'
          UNION ALL SELECT 'address', clean(address), corp_code FROM corp_registry WHERE dt = '20240331')
      WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT corp_code) > 1),
s AS (SELECT corp_code, dt, frname, lag(frname) OVER w AS before, row_number() OVER w AS k
      FROM (SELECT '20240131' AS dt, * EXCLUDE (dt) FROM survivors('20240131')
            UNION ALL SELECT '20240229', * EXCLUDE (dt) FROM survivors('20240229')
            UNION ALL SELECT '20240331', * EXCLUDE (dt) FROM survivors('20240331'))
      WINDOW w AS (PARTITION BY corp_code ORDER BY dt)),
c AS (SELECT corp_code, count(*) AS n FROM s WHERE k > 1 AND frname IS DISTINCT FROM before GROUP BY 1),
a AS (SELECT registry_id, list_type, count(*) AS n FROM adverse_records GROUP BY 1, 2),
p AS (SELECT registry_id, notice_type, count(*) AS n FROM public_notices GROUP BY 1, 2),
i AS (SELECT registry_id, CASE WHEN right_type IN ('发明专利', '实用新型', '外观设计') THEN 'patents'
                               WHEN right_type = '商标' THEN 'trademarks' WHEN right_type = '域名' THEN 'domains' END AS kind,
             count(DISTINCT right_code) AS n FROM ip_rights GROUP BY 1, 2),
j AS (SELECT registry_id, count(DISTINCT post_id) AS n FROM job_posts GROUP BY 1),
r AS (
    SELECT corp_code, 'shared_' || attr AS indicator, 'structure' AS risk_class, n AS raw
    FROM m JOIN h ON h.value = CASE attr WHEN 'phone' THEN contact_phone WHEN 'email' THEN email ELSE address END
    UNION ALL SELECT corp_code, list_type, 'compliance', n FROM m JOIN a USING (registry_id)
    UNION ALL SELECT corp_code, 'equity_freeze', 'compliance', n FROM m JOIN p USING (registry_id) WHERE notice_type = 'equity_freeze'
    UNION ALL SELECT corp_code, 'capital', 'compliance', reg_capital FROM m
    UNION ALL SELECT corp_code, 'rep_changes_6m', 'compliance', n FROM m JOIN c USING (corp_code)
    UNION ALL SELECT corp_code, 'rep_changes_2y', 'compliance', n FROM m JOIN c USING (corp_code)
    UNION ALL SELECT corp_code, CASE notice_type WHEN 'tender' THEN 'tenders' ELSE 'bids_won' END, 'activity', n
              FROM m JOIN p USING (registry_id) WHERE notice_type IN ('tender', 'bid_won')
    UNION ALL SELECT corp_code, kind, 'activity', n FROM m JOIN i USING (registry_id) WHERE kind IS NOT NULL
    UNION ALL SELECT corp_code, 'posts', 'activity', n FROM m JOIN j USING (registry_id)),
names(indicator, risk_class, rule) AS (VALUES
    ('shared_phone', 'structure', 'q'), ('shared_email', 'structure', 'q'), ('shared_address', 'structure', 'q'),
    ('enforcement', 'compliance', 'q'), ('lost_case', 'compliance', 'q'), ('penalty', 'compliance', 'q'),
    ('tax_arrears', 'compliance', 'q'), ('abnormal_operation', 'compliance', 'q'), ('court_notice', 'compliance', 'q'),
    ('equity_freeze', 'compliance', 'q'), ('capital', 'compliance', 'capital'), ('rep_changes_6m', 'compliance', 'any'),
    ('rep_changes_2y', 'compliance', 'many'), ('posts', 'activity', 'none'), ('tenders', 'activity', 'none'),
    ('bids_won', 'activity', 'none'), ('patents', 'activity', 'none'), ('trademarks', 'activity', 'none'), ('domains', 'activity', 'none')),
f AS MATERIALIZED (
    SELECT m.corp_code, n.indicator, n.risk_class, n.rule, CAST(coalesce(r.raw, 0) AS DOUBLE) AS raw
    FROM m CROSS JOIN names n LEFT JOIN r ON r.corp_code = m.corp_code AND r.indicator = n.indicator),
q AS (SELECT indicator, quantile_cont(raw, 0.25) AS q1, quantile_cont(raw, 0.5) AS q2, quantile_cont(raw, 0.75) AS q3 FROM f GROUP BY 1)
SELECT corp_code, indicator, risk_class, raw,
       CASE rule WHEN 'capital' THEN CASE WHEN raw >= 100000 THEN 4.0 ELSE 0.0 END
                 WHEN 'any' THEN CASE WHEN raw <> 0 THEN 4.0 ELSE 0.0 END
                 WHEN 'many' THEN CASE WHEN raw >= 3 THEN 4.0 ELSE 0.0 END
                 WHEN 'none' THEN CASE WHEN raw = 0 THEN 4.0 ELSE 0.0 END
                 ELSE CASE WHEN raw = 0 THEN 0.0 WHEN raw <= q1 THEN 2.5 WHEN raw <= q2 THEN 5.0 WHEN raw <= q3 THEN 7.5 ELSE 10.0 END END AS points
FROM f JOIN q USING (indicator)
