WITH
-- include: part_parsed_trade_lines
SELECT s.file_name, count(*) AS lines, count(*) FILTER (WHERE s.status = 'loaded') AS loaded,
       count(*) FILTER (WHERE s.status = 'rejected') AS rejected, count(*) FILTER (WHERE s.status = 'blank') AS blank,
       count(*) FILTER (WHERE s.status = 'loaded' AND t.TradeDate IS NULL) AS undated
FROM feed_status s LEFT JOIN loaded_trades t USING (line_no)
GROUP BY s.file_name
