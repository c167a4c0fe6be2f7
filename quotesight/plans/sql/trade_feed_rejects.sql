WITH
-- include: part_parsed_trade_lines
SELECT line_no, file_name, line FROM feed_status WHERE status = 'rejected'
