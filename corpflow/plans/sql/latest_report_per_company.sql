-- Newest report per registry_id, ties to the greatest report_id.
SELECT report_id, registry_id, report_date, revenue, net_profit, total_assets, rd_expense, employees FROM latest_reports()
