-- Imputed features scaled to 0-99 within the industry.
SELECT registry_id, s_revenue, s_net_profit, s_total_assets, s_rd_expense FROM minmax()
