WITH
-- include: part_parsed_trade_lines
,
all_reports AS (SELECT * FROM trade_reports UNION ALL BY NAME SELECT * EXCLUDE (line_no) FROM loaded_trades),
-- include: part_current_reports
SELECT * FROM current_reports
