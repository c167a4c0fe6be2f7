SELECT count(*) AS trade_count FROM trade_reports
