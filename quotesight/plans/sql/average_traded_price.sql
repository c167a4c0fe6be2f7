WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT r.msg_offset, r."asOf", m.averageTradedPrice
FROM dated_rfqs r JOIN m_avg m USING (msg_offset)
