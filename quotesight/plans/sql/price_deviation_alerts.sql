WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
,
deviations AS (
    SELECT r.entityId, r.msg_offset, r.isin, r.price, m.averageTradedPrice,
           (r.price - m.averageTradedPrice) / m.averageTradedPrice * 10000 AS deviationBp
    FROM dated_rfqs r JOIN m_avg m USING (msg_offset) WHERE m.averageTradedPrice <> 0
)
SELECT *, count(*) OVER (PARTITION BY entityId) AS entityAlerts FROM deviations WHERE abs(deviationBp) > 300
