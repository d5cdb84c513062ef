-- Wide risk table: run-snapshot companies with their latest-updated name, the run month and every indicator.
WITH n AS (
    SELECT corp_code, company_name FROM (
        SELECT corp_code, company_name, row_number() OVER (PARTITION BY corp_code ORDER BY updated_at DESC NULLS LAST, company_name ASC NULLS LAST) AS rn
        FROM corp_registry WHERE dt = '20240331') WHERE rn = 1
),
i0 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    a AS (SELECT max(rcv_date) AS a FROM fx_receipts),
    w AS (SELECT r.* FROM fx_receipts r, a WHERE r.rcv_date BETWEEN CAST(a.a - INTERVAL 12 MONTH AS DATE) AND a.a)
    SELECT s.corp_code,
           coalesce((SELECT sum(tx_amt_usd) FROM w WHERE w.corp_code = s.corp_code
                     AND w.tx_code IN ('121010','121020','121040','121080','121090','121990')), 0.0) AS corp_inc_amt
    FROM spine s
),
i1 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    rw AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
    den AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM rw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1)
    SELECT s.corp_code,
           CASE WHEN num.v IS NULL AND den.v IS NULL THEN NULL
                WHEN coalesce(den.v, 1) = 0 THEN NULL
                ELSE coalesce(num.v, 1) / coalesce(den.v, 1) END AS corp_exp_inc_prop
    FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
),
i2 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    monthly AS (SELECT corp_code, date_trunc('month', pay_date) AS m, sum(tx_amt_usd) AS total
                FROM pw WHERE rcvpay_attr_code = 'A' AND tx_code IN ('121010','121020','121040','121080','121090','121990')
                GROUP BY 1, 2 HAVING sum(tx_amt_usd) IS NOT NULL),
    agg AS (SELECT corp_code, CASE WHEN avg(total) = 0 THEN NULL ELSE var_pop(total) / avg(total) END AS v FROM monthly GROUP BY 1)
    SELECT s.corp_code, agg.v AS yf_prepay_amt_varicoef FROM spine s LEFT JOIN agg USING (corp_code)
),
i3 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    hit AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id
            WHERE c.dt = '20240331' AND a.list_type IN ('penalty','enforcement','default','court_notice','lost_case','tax_arrears'))
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS black_abnormal
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i4 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
    num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE rcvpay_attr_code = 'A' AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
    den AS (SELECT corp_code, sum(deal_amt_usd) AS v FROM cw WHERE direction = 'I' GROUP BY 1)
    SELECT s.corp_code,
           CASE WHEN num.v IS NULL AND den.v IS NULL THEN NULL
                ELSE coalesce(num.v, 1) / CASE WHEN coalesce(den.v, 1) = 0 THEN 1 ELSE coalesce(den.v, 1) END END AS import_trade_prepay_prop
    FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
),
i5 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
    num AS (SELECT corp_code, sum(deal_amt_usd) AS v FROM cw WHERE direction = 'I' GROUP BY 1),
    den AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('121010','121020','121040','121080','121090','121990','121100','121110') GROUP BY 1)
    SELECT s.corp_code,
           coalesce(num.v, 0) / CASE WHEN den.v IS NULL OR den.v = 0 THEN 1 ELSE den.v END AS import_fxpay_ratio
    FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
),
i6 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT corp_code, tx_code, settle_method_code FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    rw AS (SELECT corp_code, tx_code, settle_method_code FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    deals AS (SELECT * FROM pw WHERE tx_code IN ('122010','121030') UNION ALL SELECT * FROM rw WHERE tx_code IN ('122010','121030')),
    agg AS (SELECT corp_code, count(*) FILTER (WHERE settle_method_code = 'T') AS wire, count(*) AS n FROM deals GROUP BY 1)
    SELECT s.corp_code, CAST(agg.wire AS DOUBLE) / agg.n AS entreport_wire_ratio
    FROM spine s LEFT JOIN agg USING (corp_code)
),
i7 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)),
    rw AS (SELECT * FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    p AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM pw WHERE tx_code IN ('122010','121030') AND tx_ccy_code <> 'CNY' GROUP BY 1),
    r AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM rw WHERE tx_code IN ('122010','121030') GROUP BY 1)
    SELECT s.corp_code, coalesce(p.v, 0.0) AS pay_amt, coalesce(r.v, 0.0) AS inc_amt,
           CASE WHEN coalesce(p.v, 0.0) > 200000 AND coalesce(r.v, 0.0) < 10000 THEN 1 ELSE 0 END AS entreport_no_income
    FROM spine s LEFT JOIN p USING (corp_code) LEFT JOIN r USING (corp_code)
),
i8 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    cleaned AS (SELECT DISTINCT corp_code,
                       regexp_replace(regexp_replace(regexp_replace(
                           regexp_replace(contact_phone, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g'),
                           '^\+86', ''), '(转|ext).*$', ''), '[^0-9]', '', 'g') AS phone
                FROM corp_registry),
    mobiles AS (SELECT * FROM cleaned WHERE regexp_full_match(phone, '1[3-9][0-9]{9}')),
    shared AS (SELECT phone FROM mobiles GROUP BY phone HAVING count(DISTINCT corp_code) >= 2)
    SELECT s.corp_code,
           CASE WHEN EXISTS (SELECT 1 FROM mobiles m JOIN shared USING (phone) WHERE m.corp_code = s.corp_code) THEN 1 ELSE 0 END AS basic_multi_phone
    FROM spine s
),
i9 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    rk AS (SELECT *, CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                          ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
           FROM fx_receipts),
    listed AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id WHERE a.list_type = 'tax_fraud'),
    listed_keys AS (SELECT DISTINCT k, corp_code AS holder FROM rk WHERE corp_code IN (SELECT corp_code FROM listed) AND k IS NOT NULL),
    w AS (SELECT * FROM rk WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    hit AS (SELECT DISTINCT w.corp_code FROM w JOIN listed_keys l ON l.k = w.k AND l.holder <> w.corp_code)
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS black_suspect_taxfraud_rel
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i10 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT corp_code, cp_rcver_name AS n FROM fx_payments
           WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
             AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
    rw AS (SELECT corp_code, cp_payer_name AS n FROM fx_receipts
           WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
             AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
    pk AS (SELECT DISTINCT corp_code, CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                          ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k FROM pw),
    rk AS (SELECT DISTINCT corp_code, CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                          ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k FROM rw),
    hit AS (SELECT DISTINCT pk.corp_code FROM pk JOIN rk ON pk.corp_code = rk.corp_code AND pk.k = rk.k)
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_same_payrcv_cp
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i11 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    w AS (SELECT corp_code, tx_amt_usd, settle_method_code = 'T' AS wire,
                 CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
          FROM fx_receipts
          WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    wide AS (SELECT k FROM w WHERE wire AND k IS NOT NULL GROUP BY k HAVING count(DISTINCT corp_code) > 10),
    agg AS (SELECT corp_code, sum(tx_amt_usd) FILTER (WHERE wire AND k IN (SELECT k FROM wide)) AS num, sum(tx_amt_usd) AS den FROM w GROUP BY 1),
    shares AS (SELECT corp_code, CASE WHEN den IS NULL OR den = 0 THEN NULL ELSE coalesce(num, 0) / den END AS share FROM agg)
    SELECT s.corp_code, shares.share, CASE WHEN shares.share > 0.5 THEN 1 ELSE 0 END AS same_foreign_partner
    FROM spine s LEFT JOIN shares USING (corp_code)
),
i12 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree <= 2
             UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree <= 2),
    ids AS (SELECT DISTINCT registry_id, corp_code FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
    related AS (SELECT ends.corp_code, ids.corp_code AS rel FROM ends JOIN ids ON ids.registry_id = ends.k
                UNION SELECT corp_code, corp_code FROM spine),
    pw AS (SELECT corp_code, sum(tx_amt_usd) AS paid FROM fx_payments
           WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
             AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1),
    den AS (SELECT related.corp_code, sum(pw.paid) AS v FROM related JOIN pw ON pw.corp_code = related.rel GROUP BY 1),
    num AS (SELECT corp_code, sum(tx_amt_usd) AS v FROM fx_receipts
            WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
              AND tx_code IN ('121010','121020','121040','121080','121090','121990') GROUP BY 1)
    SELECT s.corp_code, coalesce(num.v, 0) / CASE WHEN den.v IS NULL OR den.v = 0 THEN 1 ELSE den.v END AS collect_relpay_ratio
    FROM spine s LEFT JOIN num USING (corp_code) LEFT JOIN den USING (corp_code)
),
i13 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    n AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
          UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
    agg AS (SELECT corp_code, CAST(count(*) FILTER (WHERE k IN (SELECT registry_id FROM adverse_records WHERE registry_id IS NOT NULL)) AS DOUBLE) / count(*) AS v
            FROM n GROUP BY 1)
    SELECT s.corp_code, agg.v AS rel_abnormal_ratio FROM spine s LEFT JOIN agg USING (corp_code)
),
i14 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    p AS (SELECT DISTINCT corp_code, pay_date FROM fx_payments WHERE rcvpay_attr_code = 'A'),
    g AS (SELECT DISTINCT corp_code, maturity_date FROM guarantees WHERE maturity_date IS NOT NULL),
    agg AS (SELECT p.corp_code, min(abs(date_diff('day', p.pay_date, g.maturity_date))) AS v FROM p JOIN g USING (corp_code) GROUP BY 1)
    SELECT s.corp_code, CAST(agg.v AS INTEGER) AS prepay_guar_interval FROM spine s LEFT JOIN agg USING (corp_code)
),
i15 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT corp_code, pay_date FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
           AND tx_ccy_code = 'CNY'),
    rw AS (SELECT corp_code, rcv_date FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
           AND tx_code IN ('121010','121020','121040','121080','121090','121990')),
    gaps AS (SELECT rw.corp_code, date_diff('day', (SELECT max(pay_date) FROM pw WHERE pw.corp_code = rw.corp_code AND pw.pay_date < rw.rcv_date), rw.rcv_date) AS gap FROM rw),
    agg AS (SELECT corp_code, avg(gap) AS v FROM gaps WHERE gap IS NOT NULL GROUP BY 1)
    SELECT s.corp_code, CAST(agg.v AS DOUBLE) AS corp_rmbpay_genrcv_gap FROM spine s LEFT JOIN agg USING (corp_code)
),
i16 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
           AND rcvpay_attr_code = 'A'),
    adv AS (SELECT corp_code, CAST(date_trunc('month', pay_date) AS DATE) AS m, sum(tx_amt_usd) AS adv FROM pw GROUP BY 1, 2),
    mat AS (SELECT corp_code, CAST(date_trunc('month', maturity_date) AS DATE) AS m, sum(guar_amt_usd) AS mat FROM guarantees WHERE maturity_date IS NOT NULL GROUP BY 1, 2),
    hits AS (SELECT adv.corp_code, count(*) AS n FROM adv JOIN mat ON adv.corp_code = mat.corp_code AND mat.m = CAST(adv.m - INTERVAL 1 MONTH AS DATE)
             WHERE adv.adv IS NOT NULL AND mat.mat IS NOT NULL AND mat.mat > 0 AND adv.adv / mat.mat > 0.7 AND adv.adv / mat.mat < 1.3 GROUP BY 1)
    SELECT s.corp_code, coalesce(hits.n, 0) AS corp_prepay_guaramt_prop FROM spine s LEFT JOIN hits USING (corp_code)
),
i17 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    l AS (SELECT corp_code, merch_code, g_unit, deal_amt_usd / qty AS uv FROM customs_lines
          WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)
            AND direction = 'E' AND qty > 0 AND deal_amt_usd IS NOT NULL),
    peer AS (SELECT merch_code, g_unit, avg(uv) AS pm FROM l GROUP BY 1, 2),
    own AS (SELECT corp_code, merch_code, g_unit, avg(uv) AS om FROM l GROUP BY 1, 2, 3),
    hit AS (SELECT DISTINCT corp_code FROM own JOIN peer USING (merch_code, g_unit) WHERE om > 3 * pm)
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS export_higher_decleared
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i18 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    lw AS (SELECT * FROM acct_ledger WHERE deal_date BETWEEN CAST((SELECT max(deal_date) FROM acct_ledger) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(deal_date) FROM acct_ledger)),
    daily AS (SELECT corp_code, deal_date, sum(coalesce(credit_amt_usd, 0)) AS cr, sum(coalesce(debit_amt_usd, 0)) AS db FROM lw GROUP BY 1, 2),
    active AS (SELECT * FROM daily WHERE cr > 0 OR db > 0),
    marked AS (SELECT a.corp_code, a.deal_date,
                      (a.cr > 0 AND a.db > 0 AND abs(a.cr - a.db) <= 1000)
                      OR coalesce(b.cr + a.cr > 0 AND b.db + a.db > 0 AND abs((b.cr + a.cr) - (b.db + a.db)) <= 1000, false) AS pass
               FROM active a LEFT JOIN active b ON b.corp_code = a.corp_code AND b.deal_date = a.deal_date - 1),
    agg AS (SELECT corp_code, count(*) FILTER (WHERE pass) AS n, count(*) AS act FROM marked GROUP BY 1)
    SELECT s.corp_code, coalesce(agg.n, 0) AS n_days, CAST(agg.n AS DOUBLE) / agg.act AS share
    FROM spine s LEFT JOIN agg USING (corp_code)
),
i19 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    b AS (SELECT max(decl_date) AS a, CAST(max(decl_date) - INTERVAL 12 MONTH AS DATE) AS s FROM customs_lines),
    e AS (SELECT c.* FROM customs_lines c, b WHERE c.decl_date BETWEEN b.s AND b.a AND c.direction = 'E'),
    top AS (SELECT corp_code, merch_code, row_number() OVER (PARTITION BY corp_code ORDER BY deal_amt_usd DESC NULLS LAST, merch_code, line_id) AS rn FROM e),
    cover AS (SELECT r.goods_code, r.tax_rebate_rate,
                     row_number() OVER (PARTITION BY r.goods_code ORDER BY r.start_date DESC, r.tax_rebate_rate DESC) AS rn
              FROM rebate_rates r, b WHERE r.start_date <= b.s AND (r.end_date IS NULL OR r.end_date >= b.a)),
    rate AS (SELECT top.corp_code, cover.tax_rebate_rate FROM top JOIN cover ON cover.goods_code = substr(top.merch_code, 1, 8) AND cover.rn = 1 WHERE top.rn = 1)
    SELECT s.corp_code, rate.tax_rebate_rate AS export_goods_taxrate FROM spine s LEFT JOIN rate USING (corp_code)
),
i20 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    snap AS (SELECT corp_code, registry_id,
                    regexp_replace(frname, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS rep,
                    regexp_replace(contact_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS contact
             FROM corp_registry WHERE dt = '20240331'),
    same AS (SELECT corp_code, max(CASE WHEN rep IS NOT NULL AND contact IS NOT NULL
                                             AND rep NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')
                                             AND contact NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--') AND rep = contact THEN 1 ELSE 0 END) AS v
             FROM snap GROUP BY 1),
    hires AS (SELECT DISTINCT snap.corp_code FROM snap JOIN job_posts j ON j.registry_id = snap.registry_id),
    versions AS (SELECT corp_code, count(DISTINCT (frname, county_code, reg_capital)) AS n FROM corp_registry
                 WHERE dt IN ('20240131', '20240229', '20240331') GROUP BY 1),
    parts AS (SELECT s.corp_code, same.v AS same_person, CASE WHEN hires.corp_code IS NULL THEN 1 ELSE 0 END AS no_hiring,
                     CASE WHEN versions.n = 1 THEN 1 ELSE 0 END AS no_change
              FROM spine s LEFT JOIN same USING (corp_code) LEFT JOIN hires USING (corp_code) LEFT JOIN versions USING (corp_code))
    SELECT corp_code, same_person, no_hiring, no_change,
           CASE WHEN same_person = 1 AND no_hiring = 1 AND no_change = 1 THEN 1 ELSE 0 END AS suspect_shell
    FROM parts
),
i21 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    reps AS (SELECT DISTINCT corp_code, registry_id, regexp_replace(frname, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS rep
             FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
    reps2 AS (SELECT * FROM reps WHERE rep IS NOT NULL AND rep NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')),
    own_ids AS (SELECT DISTINCT corp_code, registry_id FROM corp_registry WHERE dt = '20240331' AND registry_id IS NOT NULL),
    ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree IN (1, 2)
             UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree IN (1, 2)),
    related AS (SELECT * FROM ends e WHERE NOT EXISTS (SELECT 1 FROM own_ids o WHERE o.corp_code = e.corp_code AND o.registry_id = e.k)),
    hit AS (SELECT DISTINCT r.corp_code FROM related r JOIN reps2 x ON x.registry_id = r.k
            JOIN reps2 own ON own.corp_code = r.corp_code AND own.rep = x.rep)
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS legal_multi_company
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i22 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    flows AS (SELECT corp_code, tx_code FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
              UNION ALL
              SELECT corp_code, tx_code FROM fx_receipts WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)),
    only_re AS (SELECT corp_code FROM flows GROUP BY 1 HAVING bool_and(coalesce(tx_code IN ('122010','121030'), false))),
    snap AS (SELECT * FROM corp_registry WHERE dt = '20240331'),
    ends AS (SELECT corp_code, source_key AS k FROM party_relations WHERE source_isperson = 0 AND source_degree = 1
             UNION SELECT corp_code, destination_key FROM party_relations WHERE destination_isperson = 0 AND destination_degree = 1),
    by_rel AS (SELECT DISTINCT e.corp_code, s.corp_code AS linked FROM ends e JOIN snap s ON s.registry_id = e.k),
    phones AS (SELECT DISTINCT corp_code, regexp_replace(contact_phone, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') AS ph FROM snap),
    phones2 AS (SELECT * FROM phones WHERE ph IS NOT NULL AND ph NOT IN ('', 'null', 'NULL', 'None', 'N/A', '--')),
    by_phone AS (SELECT DISTINCT a.corp_code, b.corp_code AS linked FROM phones2 a JOIN phones2 b ON a.ph = b.ph),
    linked AS (SELECT * FROM by_rel UNION SELECT * FROM by_phone),
    hit AS (SELECT DISTINCT corp_code FROM linked WHERE linked <> corp_code AND linked IN (SELECT corp_code FROM only_re))
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS rel_only_entreport
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i23 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    p AS (SELECT corp_code, pay_date, tx_amt_usd,
                 CASE WHEN regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
          FROM fx_payments
          WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
            AND tx_ccy_code = 'CNY' AND tx_amt_usd > 0),
    c AS (SELECT corp_code, deal_date, credit_amt_usd,
                 CASE WHEN regexp_replace(cp_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(cp_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
          FROM acct_ledger WHERE credit_amt_usd > 0 AND acct_type = 'RMB'),
    hit AS (SELECT DISTINCT p.corp_code FROM p JOIN c ON p.corp_code = c.corp_code AND p.k = c.k
            WHERE c.deal_date >= p.pay_date AND date_diff('day', p.pay_date, c.deal_date) <= 30
              AND c.credit_amt_usd / p.tx_amt_usd > 0.7 AND c.credit_amt_usd / p.tx_amt_usd < 1.3)
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS rmb_exp_pay_circle
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i24 AS (
    WITH rows AS (SELECT corp_code, found_date,
                         row_number() OVER (PARTITION BY corp_code ORDER BY updated_at DESC NULLS LAST, found_date ASC NULLS LAST) AS rn
                  FROM corp_registry WHERE dt = '20240331')
    SELECT corp_code, CAST(floor(date_diff('day', found_date, DATE '2024-03-31') / 365.0) AS INTEGER) AS basic_esage
    FROM rows WHERE rn = 1
),
i25 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    pw AS (SELECT corp_code, pay_date,
                  CASE WHEN regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                       ELSE substr(upper(regexp_replace(cp_rcver_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
           FROM fx_payments
           WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
             AND rcvpay_attr_code = 'A'),
    g AS (SELECT corp_code, maturity_date,
                 CASE WHEN regexp_replace(debtor_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(debtor_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
          FROM guarantees),
    hit AS (SELECT DISTINCT pw.corp_code FROM pw JOIN g ON pw.corp_code = g.corp_code AND pw.k = g.k
            WHERE g.maturity_date BETWEEN pw.pay_date AND CAST(pw.pay_date + INTERVAL 1 MONTH AS DATE))
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_cp_guar_consistent
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i26 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
    agg AS (SELECT corp_code,
                   sum(deal_amt_usd) FILTER (WHERE right(custom_trade_mode_code, 2) IN ('33','34')) AS num,
                   sum(deal_amt_usd) AS den
            FROM cw WHERE direction = 'E' GROUP BY 1)
    SELECT s.corp_code, coalesce(agg.num, 0) / CASE WHEN agg.den IS NULL OR agg.den = 0 THEN 1 ELSE agg.den END AS special_export_ratio
    FROM spine s LEFT JOIN agg USING (corp_code)
),
i27 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    cw AS (SELECT * FROM customs_lines WHERE decl_date BETWEEN CAST((SELECT max(decl_date) FROM customs_lines) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(decl_date) FROM customs_lines)),
    agg AS (SELECT corp_code, count(DISTINCT substr(merch_code, 1, 2)) AS n FROM cw WHERE direction = 'E' GROUP BY 1)
    SELECT s.corp_code, coalesce(agg.n, 0) AS export_goods_ct FROM spine s LEFT JOIN agg USING (corp_code)
),
i28 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    w AS (SELECT corp_code,
                 CASE WHEN regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                      ELSE substr(upper(regexp_replace(cp_payer_name, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 1, 15) END AS k
          FROM fx_receipts
          WHERE rcv_date BETWEEN CAST((SELECT max(rcv_date) FROM fx_receipts) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(rcv_date) FROM fx_receipts)
            AND tx_code IN ('622011','622012','622013')),
    wide AS (SELECT k FROM w WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT corp_code) > 3),
    hit AS (SELECT DISTINCT corp_code FROM w WHERE k IN (SELECT k FROM wide))
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS corp_capinc_multi_domcp
    FROM spine s LEFT JOIN hit USING (corp_code)
),
i29 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    region AS (SELECT corp_code, min(substr(province_code, 1, 2)) AS region FROM corp_registry WHERE dt = '20240331' GROUP BY 1),
    pw AS (SELECT * FROM fx_payments WHERE pay_date BETWEEN CAST((SELECT max(pay_date) FROM fx_payments) - INTERVAL 12 MONTH AS DATE) AND (SELECT max(pay_date) FROM fx_payments)
           AND rcvpay_attr_code = 'A'),
    agg AS (SELECT pw.corp_code, nullif(count(*) FILTER (WHERE substr(pw.safecode, 1, 2) <> region.region), 0) AS num, nullif(count(*), 0) AS den
            FROM pw JOIN region USING (corp_code) GROUP BY 1)
    SELECT s.corp_code,
           CASE WHEN agg.num IS NULL AND agg.den IS NULL THEN NULL
                ELSE CAST(coalesce(agg.num, 1) AS DOUBLE) / CASE WHEN coalesce(agg.den, 1) = 0 THEN 1 ELSE coalesce(agg.den, 1) END END AS prepay_elsewhere_ratio
    FROM spine s LEFT JOIN agg USING (corp_code)
),
i30 AS (
    WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
    names AS (SELECT corp_code, cp_rcver_name AS n FROM fx_payments UNION ALL SELECT corp_code, cp_payer_name FROM fx_receipts),
    keyed AS (SELECT DISTINCT corp_code,
                     CASE WHEN regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g') IN ('', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL
                          ELSE substr(upper(regexp_replace(n, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g')), 5, 16) END AS k
              FROM names),
    keys AS (SELECT * FROM keyed WHERE k IS NOT NULL AND k <> ''),
    defendants AS (SELECT DISTINCT c.corp_code FROM corp_registry c JOIN adverse_records a ON a.registry_id = c.registry_id WHERE a.list_type = 'underground_banking'),
    hit AS (SELECT DISTINCT a.corp_code FROM keys a JOIN keys b ON a.k = b.k AND a.corp_code <> b.corp_code
            WHERE b.corp_code IN (SELECT corp_code FROM defendants))
    SELECT s.corp_code, CASE WHEN hit.corp_code IS NULL THEN 0 ELSE 1 END AS suspect_illegal_rel
    FROM spine s LEFT JOIN hit USING (corp_code)
)
SELECT n.corp_code, n.company_name, '202403' AS as_of,
       i0.corp_inc_amt AS corp_inc_amt,
       i1.corp_exp_inc_prop AS corp_exp_inc_prop,
       i2.yf_prepay_amt_varicoef AS yf_prepay_amt_varicoef,
       i3.black_abnormal AS black_abnormal,
       i4.import_trade_prepay_prop AS import_trade_prepay_prop,
       i5.import_fxpay_ratio AS import_fxpay_ratio,
       i6.entreport_wire_ratio AS entreport_wire_ratio,
       i7.entreport_no_income AS entreport_no_income,
       i8.basic_multi_phone AS basic_multi_phone,
       i9.black_suspect_taxfraud_rel AS black_suspect_taxfraud_rel,
       i10.corp_same_payrcv_cp AS corp_same_payrcv_cp,
       i11.same_foreign_partner AS same_foreign_partner,
       i12.collect_relpay_ratio AS collect_relpay_ratio,
       i13.rel_abnormal_ratio AS rel_abnormal_ratio,
       i14.prepay_guar_interval AS prepay_guar_interval,
       i15.corp_rmbpay_genrcv_gap AS corp_rmbpay_genrcv_gap,
       i16.corp_prepay_guaramt_prop AS corp_prepay_guaramt_prop,
       i17.export_higher_decleared AS export_higher_decleared,
       i18.n_days AS equal_in_out_ratio_n_days,
       i18.share AS equal_in_out_ratio_share,
       i19.export_goods_taxrate AS export_goods_taxrate,
       i20.suspect_shell AS suspect_shell,
       i21.legal_multi_company AS legal_multi_company,
       i22.rel_only_entreport AS rel_only_entreport,
       i23.rmb_exp_pay_circle AS rmb_exp_pay_circle,
       i24.basic_esage AS basic_esage,
       i25.corp_cp_guar_consistent AS corp_cp_guar_consistent,
       i26.special_export_ratio AS special_export_ratio,
       i27.export_goods_ct AS export_goods_ct,
       i28.corp_capinc_multi_domcp AS corp_capinc_multi_domcp,
       i29.prepay_elsewhere_ratio AS prepay_elsewhere_ratio,
       i30.suspect_illegal_rel AS suspect_illegal_rel
FROM n
LEFT JOIN i0 ON i0.corp_code = n.corp_code
LEFT JOIN i1 ON i1.corp_code = n.corp_code
LEFT JOIN i2 ON i2.corp_code = n.corp_code
LEFT JOIN i3 ON i3.corp_code = n.corp_code
LEFT JOIN i4 ON i4.corp_code = n.corp_code
LEFT JOIN i5 ON i5.corp_code = n.corp_code
LEFT JOIN i6 ON i6.corp_code = n.corp_code
LEFT JOIN i7 ON i7.corp_code = n.corp_code
LEFT JOIN i8 ON i8.corp_code = n.corp_code
LEFT JOIN i9 ON i9.corp_code = n.corp_code
LEFT JOIN i10 ON i10.corp_code = n.corp_code
LEFT JOIN i11 ON i11.corp_code = n.corp_code
LEFT JOIN i12 ON i12.corp_code = n.corp_code
LEFT JOIN i13 ON i13.corp_code = n.corp_code
LEFT JOIN i14 ON i14.corp_code = n.corp_code
LEFT JOIN i15 ON i15.corp_code = n.corp_code
LEFT JOIN i16 ON i16.corp_code = n.corp_code
LEFT JOIN i17 ON i17.corp_code = n.corp_code
LEFT JOIN i18 ON i18.corp_code = n.corp_code
LEFT JOIN i19 ON i19.corp_code = n.corp_code
LEFT JOIN i20 ON i20.corp_code = n.corp_code
LEFT JOIN i21 ON i21.corp_code = n.corp_code
LEFT JOIN i22 ON i22.corp_code = n.corp_code
LEFT JOIN i23 ON i23.corp_code = n.corp_code
LEFT JOIN i24 ON i24.corp_code = n.corp_code
LEFT JOIN i25 ON i25.corp_code = n.corp_code
LEFT JOIN i26 ON i26.corp_code = n.corp_code
LEFT JOIN i27 ON i27.corp_code = n.corp_code
LEFT JOIN i28 ON i28.corp_code = n.corp_code
LEFT JOIN i29 ON i29.corp_code = n.corp_code
LEFT JOIN i30 ON i30.corp_code = n.corp_code
