WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
,
m_notional AS (
    SELECT r.msg_offset, coalesce(sum(CAST(t.LastQty AS DOUBLE) * t.LastPx), 0.0) AS notionalTradedSecWeek
    FROM dated_rfqs r LEFT JOIN trade_reports t
      ON t.TraderId = r.traderId AND t.SecurityID = r.isin AND t.LastQty IS NOT NULL AND t.LastPx IS NOT NULL
     AND t.TradeDate >= r."asOf" - 7 AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
)
SELECT d.*, m.notionalTradedSecWeek FROM decorated d JOIN m_notional m USING (msg_offset)
