WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT 'averageTradedPrice' AS metric, count(*) FILTER (WHERE averageTradedPrice <> 0.0) AS rfqs FROM decorated
UNION ALL SELECT 'instrumentLiquidity', count(*) FILTER (WHERE instrumentLiquidity <> 0) FROM decorated
UNION ALL SELECT 'tradesWithEntityToday', count(*) FILTER (WHERE tradesWithEntityToday <> 0) FROM decorated
UNION ALL SELECT 'tradesWithEntityPastWeek', count(*) FILTER (WHERE tradesWithEntityPastWeek <> 0) FROM decorated
UNION ALL SELECT 'tradesWithEntityPastYear', count(*) FILTER (WHERE tradesWithEntityPastYear <> 0) FROM decorated
UNION ALL SELECT 'tradeSideBiasWeek', count(*) FILTER (WHERE tradeSideBiasWeek <> -1) FROM decorated
UNION ALL SELECT 'tradeSideBiasMonth', count(*) FILTER (WHERE tradeSideBiasMonth <> -1) FROM decorated
UNION ALL SELECT 'volumeTradedWeekToDate', count(*) FILTER (WHERE volumeTradedWeekToDate <> 0) FROM decorated
UNION ALL SELECT 'volumeTradedMonthToDate', count(*) FILTER (WHERE volumeTradedMonthToDate <> 0) FROM decorated
UNION ALL SELECT 'volumeTradedYearToDate', count(*) FILTER (WHERE volumeTradedYearToDate <> 0) FROM decorated
UNION ALL SELECT 'volumeTradedSecWeekToDate', count(*) FILTER (WHERE volumeTradedSecWeekToDate <> 0) FROM decorated
UNION ALL SELECT 'volumeTradedSecMonthToDate', count(*) FILTER (WHERE volumeTradedSecMonthToDate <> 0) FROM decorated
UNION ALL SELECT 'volumeTradedSecYearToDate', count(*) FILTER (WHERE volumeTradedSecYearToDate <> 0) FROM decorated
