-- Financial features with missing values replaced by the industry mean.
SELECT registry_id, industry_code, revenue, net_profit, total_assets, rd_expense FROM imputed()
