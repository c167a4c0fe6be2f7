WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
,
of_week AS (
    SELECT r.msg_offset, sum(CAST(t.LastQty AS DOUBLE) * t.LastPx) / nullif(sum(t.LastQty) FILTER (WHERE t.LastPx IS NOT NULL), 0) AS vwapWeek
    FROM rfqs r LEFT JOIN trade_reports t ON t.SecurityID = r.isin AND t.TradeDate <= r."asOf" AND t.TradeDate >= r."asOf" - 7
    GROUP BY r.msg_offset
),
of_month AS (
    SELECT r.msg_offset, count(DISTINCT t.TraderId) AS activeTradersMonth, median(t.LastQty) AS medianQtyMonth
    FROM rfqs r LEFT JOIN trade_reports t ON t.SecurityID = r.isin AND t.TradeDate <= r."asOf" AND t.TradeDate >= date_trunc('month', r."asOf")
    GROUP BY r.msg_offset
),
of_year AS (
    SELECT r.msg_offset, max(t.LastQty) AS largestTradeYear
    FROM rfqs r LEFT JOIN trade_reports t ON t.EntityId = r.entityId AND t.SecurityID = r.isin AND t.TradeDate <= r."asOf" AND t.TradeDate >= r."asOf" - 365
    GROUP BY r.msg_offset
),
of_ever AS (
    SELECT r.msg_offset, max(t.TradeDate) AS lastTradeDate
    FROM rfqs r LEFT JOIN trade_reports t ON t.TraderId = r.traderId AND t.SecurityID = r.isin AND t.TradeDate <= r."asOf"
    GROUP BY r.msg_offset
)
SELECT r.msg_offset, r."asOf", m.averageTradedPrice, vwapWeek, activeTradersMonth, medianQtyMonth, largestTradeYear, lastTradeDate
FROM rfqs r JOIN m_avg m USING (msg_offset) JOIN of_week USING (msg_offset) JOIN of_month USING (msg_offset)
JOIN of_year USING (msg_offset) JOIN of_ever USING (msg_offset)
