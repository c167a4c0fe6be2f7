WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT r.msg_offset, r."asOf", m.instrumentLiquidity
FROM dated_rfqs r JOIN m_liq m USING (msg_offset)
