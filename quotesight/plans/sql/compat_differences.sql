WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
,
-- include: part_legacy_metric_values
,
both_values AS (
    SELECT d.msg_offset, 'averageTradedPrice' AS metric, CAST(d.averageTradedPrice AS DOUBLE) AS defaultValue, CAST(l.averageTradedPrice AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'instrumentLiquidity' AS metric, CAST(d.instrumentLiquidity AS DOUBLE) AS defaultValue, CAST(l.instrumentLiquidity AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'tradesWithEntityToday' AS metric, CAST(d.tradesWithEntityToday AS DOUBLE) AS defaultValue, CAST(l.tradesWithEntityToday AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'tradesWithEntityPastWeek' AS metric, CAST(d.tradesWithEntityPastWeek AS DOUBLE) AS defaultValue, CAST(l.tradesWithEntityPastWeek AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'tradesWithEntityPastYear' AS metric, CAST(d.tradesWithEntityPastYear AS DOUBLE) AS defaultValue, CAST(l.tradesWithEntityPastYear AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'tradeSideBiasWeek' AS metric, CAST(d.tradeSideBiasWeek AS DOUBLE) AS defaultValue, CAST(l.tradeSideBiasWeek AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'tradeSideBiasMonth' AS metric, CAST(d.tradeSideBiasMonth AS DOUBLE) AS defaultValue, CAST(l.tradeSideBiasMonth AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'volumeTradedMonthToDate' AS metric, CAST(d.volumeTradedMonthToDate AS DOUBLE) AS defaultValue, CAST(l.volumeTradedMonthToDate AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'volumeTradedYearToDate' AS metric, CAST(d.volumeTradedYearToDate AS DOUBLE) AS defaultValue, CAST(l.volumeTradedYearToDate AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'volumeTradedSecWeekToDate' AS metric, CAST(d.volumeTradedSecWeekToDate AS DOUBLE) AS defaultValue, CAST(l.volumeTradedSecWeekToDate AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'volumeTradedSecMonthToDate' AS metric, CAST(d.volumeTradedSecMonthToDate AS DOUBLE) AS defaultValue, CAST(l.volumeTradedSecMonthToDate AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
    UNION ALL SELECT d.msg_offset, 'volumeTradedSecYearToDate' AS metric, CAST(d.volumeTradedSecYearToDate AS DOUBLE) AS defaultValue, CAST(l.volumeTradedSecYearToDate AS DOUBLE) AS compatValue FROM decorated d JOIN legacy_decorated l USING (msg_offset)
)
SELECT * FROM both_values
WHERE CASE WHEN metric = 'averageTradedPrice'
           THEN abs(defaultValue - compatValue) > 1e-9 * greatest(abs(defaultValue), abs(compatValue))
           ELSE defaultValue <> compatValue END
