-- Shared macros of the reference SQL: text cleaning and the registry survivor rule.
-- clean(x): trimmed text (ASCII, no-break and full-width spaces), NULL for placeholders.
CREATE OR REPLACE TEMP MACRO trimws(x) AS regexp_replace(x, '^[\s\x{00a0}\x{3000}]+|[\s\x{00a0}\x{3000}]+$', '', 'g');
CREATE OR REPLACE TEMP MACRO clean(x) AS CASE WHEN trimws(x) IN ('', ' ', 'null', 'NULL', 'None', 'N/A', '--') THEN NULL ELSE trimws(x) END;
-- headcount(x): digits (optionally with 人) give the number, other text 1, NULL 0.
CREATE OR REPLACE TEMP MACRO headcount(x) AS CASE WHEN x IS NULL THEN 0
    WHEN regexp_full_match(trimws(x), '[0-9]+人?') THEN CAST(regexp_extract(trimws(x), '^([0-9]+)', 1) AS BIGINT) ELSE 1 END;
-- survivors(snap): one cleaned registry row per corp_code of snapshot snap: fewest blank vertex columns,
-- then newest updated_at, smallest name, smallest phone, then every other column ascending.
CREATE OR REPLACE TEMP MACRO survivors(snap) AS TABLE
WITH c AS (
    SELECT corp_code, clean(dt) AS dt, clean(registry_id) AS registry_id, clean(credit_code) AS credit_code,
           clean(company_name) AS company_name, clean(company_type) AS company_type, clean(industry_code) AS industry_code,
           clean(province_code) AS province_code, clean(county_code) AS county_code, clean(address) AS address,
           reg_capital, found_date, cancel_date, clean(status) AS status, clean(frname) AS frname,
           clean(contact_name) AS contact_name, clean(contact_phone) AS contact_phone, clean(email) AS email,
           is_listed, updated_at
    FROM corp_registry WHERE dt = snap),
r AS (
    SELECT *, row_number() OVER (PARTITION BY corp_code ORDER BY
        (registry_id IS NULL)::INT + (company_name IS NULL)::INT + (province_code IS NULL)::INT
          + (county_code IS NULL)::INT + (frname IS NULL)::INT + (contact_phone IS NULL)::INT,
        updated_at DESC NULLS LAST, company_name NULLS LAST, contact_phone NULLS LAST,
        dt NULLS LAST, registry_id NULLS LAST, credit_code NULLS LAST, company_type NULLS LAST, industry_code NULLS LAST,
        province_code NULLS LAST, county_code NULLS LAST, address NULLS LAST, reg_capital NULLS LAST, found_date NULLS LAST,
        cancel_date NULLS LAST, status NULLS LAST, frname NULLS LAST, contact_name NULLS LAST, email NULLS LAST,
        is_listed NULLS LAST) AS rn
    FROM c)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1;
-- master(snap): survivors with activity, organisation code and adverse-list flags.
CREATE OR REPLACE TEMP MACRO master(snap) AS TABLE
SELECT s.*,
       CASE WHEN length(s.credit_code) = 18 THEN substr(s.credit_code, 9, 9) END AS org_code,
       CASE WHEN (contains(s.status, '存续') OR contains(s.status, '在营') OR contains(s.status, '开业'))
                 AND s.cancel_date IS NULL THEN 1 ELSE 0 END AS is_active,
       CASE WHEN EXISTS (SELECT 1 FROM adverse_records a WHERE a.registry_id = s.registry_id AND a.list_type = 'penalty') THEN 1 ELSE 0 END AS on_penalty,
       CASE WHEN EXISTS (SELECT 1 FROM adverse_records a WHERE a.registry_id = s.registry_id AND a.list_type = 'default') THEN 1 ELSE 0 END AS on_default,
       CASE WHEN EXISTS (SELECT 1 FROM adverse_records a WHERE a.registry_id = s.registry_id AND a.list_type = 'negative_list') THEN 1 ELSE 0 END AS on_negative_list
FROM survivors(snap) s;
-- latest_reports(): newest report per registry_id, ties to the greatest report_id.
CREATE OR REPLACE TEMP MACRO latest_reports() AS TABLE
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY report_date DESC, report_id DESC) AS rn FROM fin_reports)
WHERE rn = 1;
-- features(): latest report joined to one master record per registry_id (smallest corp_code).
CREATE OR REPLACE TEMP MACRO features() AS TABLE
WITH m AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY registry_id ORDER BY corp_code) AS rn
    FROM master('20240331') WHERE registry_id IS NOT NULL) WHERE rn = 1)
SELECT l.*, m.industry_code, m.province_code FROM latest_reports() l JOIN m USING (registry_id);
-- imputed(): features with missing, NaN and infinite values replaced by the industry mean (0 when none).
CREATE OR REPLACE TEMP MACRO okv(x) AS CASE WHEN x IS NULL OR isnan(x) OR isinf(x) THEN NULL ELSE x END;
CREATE OR REPLACE TEMP MACRO imputed() AS TABLE
SELECT registry_id, industry_code,
       coalesce(okv(revenue), avg(okv(revenue)) OVER g, 0.0) AS revenue,
       coalesce(okv(net_profit), avg(okv(net_profit)) OVER g, 0.0) AS net_profit,
       coalesce(okv(total_assets), avg(okv(total_assets)) OVER g, 0.0) AS total_assets,
       coalesce(okv(rd_expense), avg(okv(rd_expense)) OVER g, 0.0) AS rd_expense
FROM features() WINDOW g AS (PARTITION BY industry_code);
-- minmax(): imputed features scaled to 0-99 within the industry, 50 for a constant group.
CREATE OR REPLACE TEMP MACRO mm(x, lo, hi) AS CASE WHEN hi = lo THEN 50.0 ELSE 99 * (x - lo) / (hi - lo) END;
CREATE OR REPLACE TEMP MACRO minmax() AS TABLE
SELECT registry_id, industry_code,
       mm(revenue, min(revenue) OVER g, max(revenue) OVER g) AS s_revenue,
       mm(net_profit, min(net_profit) OVER g, max(net_profit) OVER g) AS s_net_profit,
       mm(total_assets, min(total_assets) OVER g, max(total_assets) OVER g) AS s_total_assets,
       mm(rd_expense, min(rd_expense) OVER g, max(rd_expense) OVER g) AS s_rd_expense
FROM imputed() WINDOW g AS (PARTITION BY industry_code);
