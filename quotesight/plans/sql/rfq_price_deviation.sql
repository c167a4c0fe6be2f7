WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT r.msg_offset, r.price, m.averageTradedPrice,
       CASE WHEN m.averageTradedPrice <> 0 THEN (r.price - m.averageTradedPrice) / m.averageTradedPrice * 10000 END AS deviationBp
FROM dated_rfqs r JOIN m_avg m USING (msg_offset)
