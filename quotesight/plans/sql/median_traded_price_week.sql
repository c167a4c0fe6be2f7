WITH
-- include: part_parsed_rfqs
SELECT r.msg_offset, r."asOf", coalesce(median(t.LastPx), 0.0) AS medianTradedPrice
FROM rfqs r LEFT JOIN trade_reports t
  ON t.SecurityID = r.isin AND t.LastPx IS NOT NULL AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
GROUP BY r.msg_offset, r."asOf"
