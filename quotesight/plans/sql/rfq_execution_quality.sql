WITH
-- include: part_parsed_rfqs
,
all_reports AS (SELECT * FROM trade_reports),
-- include: part_current_reports
,
fills AS (
    SELECT l.rfq_id, count(*) AS reports, CAST(coalesce(sum(LastQty), 0) AS BIGINT) AS filledQty,
           sum(CAST(LastQty AS DOUBLE) * LastPx) AS amount, sum(LastQty) FILTER (WHERE LastPx IS NOT NULL) AS priced, max(TradeDate) AS last
    FROM (SELECT DISTINCT rfq_id, trade_report_id FROM rfq_executions) l JOIN current_reports c ON c.TradeReportId = l.trade_report_id
    GROUP BY l.rfq_id
),
averages AS (SELECT *, CASE WHEN priced <> 0 THEN amount / CAST(priced AS DOUBLE) END AS average FROM fills)
SELECT r.msg_offset, reports, filledQty,
       CASE WHEN r.quantity <> 0 THEN CAST(filledQty AS DOUBLE) / r.quantity * 100 END AS filledPct,
       average AS avgFillPrice,
       CASE WHEN r.price <> 0 THEN round(CASE r.side WHEN 'B' THEN 1 WHEN 'S' THEN -1 END * (average - r.price) / r.price * 10000, 4) END AS slippageBp,
       CAST(last - r."asOf" AS INTEGER) AS daysToFill
FROM rfqs r JOIN averages a ON a.rfq_id = r.id
