-- Registry credit score (base 450, age 3 per year up to 20 years, capital 10 per decimal digit up to 40, activity 30,
-- listing 20, minus 15 per adverse-list flag), its band, top-percent bands within industry and province, and the
-- trend against the score in snapshot 20240229 (as of 2024-02-29).
CREATE OR REPLACE TEMP MACRO credit(found, cap, active, listed, flags, as_of) AS
    450 + greatest(least(coalesce(floor(datediff('day', found, as_of) / 365), 0), 20), 0) * 3
        + greatest(least(log10(coalesce(cap, 0.0) + 1) * 10, 40.0), 0.0) + active * 30 + coalesce(listed, 0) * 20 - flags * 15;
CREATE OR REPLACE TEMP MACRO topband(p) AS CAST(CASE WHEN p < 5 THEN 5 WHEN p < 10 THEN 10 WHEN p < 20 THEN 20
    WHEN p < 30 THEN 30 WHEN p < 40 THEN 40 WHEN p < 50 THEN 50 WHEN p < 60 THEN 60 WHEN p < 70 THEN 70
    WHEN p < 80 THEN 80 WHEN p < 90 THEN 90 ELSE 100 END AS INTEGER);
WITH now AS (SELECT corp_code, industry_code, province_code,
                    CAST(credit(found_date, reg_capital, is_active, is_listed, on_penalty + on_default + on_negative_list,
                                DATE '2024-03-31') AS DOUBLE) AS score
             FROM master('20240331')),
prev AS (SELECT corp_code, CAST(credit(found_date, reg_capital, is_active, is_listed, on_penalty + on_default + on_negative_list,
                                       DATE '2024-02-29') AS DOUBLE) AS prev_score
         FROM master('20240229')),
ranked AS (SELECT *, 100.0 * rank() OVER (PARTITION BY industry_code ORDER BY score DESC) / count(*) OVER (PARTITION BY industry_code) AS pi,
                  100.0 * rank() OVER (PARTITION BY province_code ORDER BY score DESC) / count(*) OVER (PARTITION BY province_code) AS pp
           FROM now)
SELECT r.corp_code, r.score,
       CASE WHEN r.score < 500 THEN 'very_poor' WHEN r.score < 530 THEN 'poor' WHEN r.score < 560 THEN 'fair'
            WHEN r.score < 580 THEN 'good' ELSE 'excellent' END AS score_band,
       topband(r.pi) AS industry_band, topband(r.pp) AS region_band,
       CASE WHEN p.prev_score IS NULL THEN 'new' WHEN r.score > p.prev_score THEN 'up'
            WHEN r.score = p.prev_score THEN 'flat' ELSE 'down' END AS trend
FROM ranked r LEFT JOIN prev p USING (corp_code)
