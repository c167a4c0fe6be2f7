WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT r.msg_offset, r."asOf", m.tradesWithEntityToday
FROM dated_rfqs r JOIN m_today m USING (msg_offset)
