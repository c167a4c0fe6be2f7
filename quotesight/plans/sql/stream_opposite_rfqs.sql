WITH
-- include: part_parsed_rfqs
SELECT r.msg_offset, m.msg_offset AS matchOffset, m.entityId AS matchEntityId, least(r.quantity, m.quantity) AS crossQty
FROM rfqs r JOIN rfqs m
  ON m.isin = r.isin AND m.msg_offset < r.msg_offset AND m.entityId <> r.entityId
 AND ((r.side = 'B' AND m.side = 'S') OR (r.side = 'S' AND m.side = 'B'))
 AND m."asOf" BETWEEN r."asOf" - 7 AND r."asOf"
QUALIFY row_number() OVER (PARTITION BY r.msg_offset ORDER BY m.msg_offset DESC) = 1
