WITH
-- include: part_parsed_rfqs
,
-- include: part_static
SELECT r.msg_offset, r.traderId, r.entityId,
       CASE WHEN NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.traderId = r.traderId) THEN 'unknown_trader'
            ELSE 'entity_mismatch' END AS reason
FROM rfqs r
WHERE NOT EXISTS (SELECT 1 FROM counterparties c WHERE c.traderId = r.traderId AND c.entityId = r.entityId)
