WITH
-- include: part_parsed_rfqs
,
asked AS (SELECT traderId, id, min("asOf") AS day FROM rfqs GROUP BY traderId, id)
SELECT traderId, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS rfqs,
       count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hitRatio
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM rfq_executions e JOIN trade_reports t ON t.TradeReportId = e.trade_report_id
        WHERE e.rfq_id = asked.id AND t.TradeDate = asked.day) AS hit
    FROM asked
)
GROUP BY ALL
