-- Smallest absolute day gap between any advance payment and any own guarantee maturity, all time.
WITH spine AS (SELECT DISTINCT corp_code FROM corp_registry WHERE dt = '20240331'),
p AS (SELECT DISTINCT corp_code, pay_date FROM fx_payments WHERE rcvpay_attr_code = 'A'),
g AS (SELECT DISTINCT corp_code, maturity_date FROM guarantees WHERE maturity_date IS NOT NULL),
agg AS (SELECT p.corp_code, min(abs(date_diff('day', p.pay_date, g.maturity_date))) AS v FROM p JOIN g USING (corp_code) GROUP BY 1)
SELECT s.corp_code, CAST(agg.v AS INTEGER) AS prepay_guar_interval FROM spine s LEFT JOIN agg USING (corp_code)
