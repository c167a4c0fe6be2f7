WITH
-- include: part_parsed_trade_lines
SELECT * FROM loaded_trades
