WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT r.msg_offset, r.quantity, m.instrumentLiquidity,
       CASE WHEN m.instrumentLiquidity > 0 THEN CAST(r.quantity AS DOUBLE) * 100 / CAST(m.instrumentLiquidity AS DOUBLE) END AS sizePct
FROM dated_rfqs r JOIN m_liq m USING (msg_offset)
