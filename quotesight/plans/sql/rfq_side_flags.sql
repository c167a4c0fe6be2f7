WITH
-- include: part_parsed_rfqs
SELECT msg_offset, side, coalesce(side = 'B', false) AS isBuySide, coalesce(side = 'S', false) AS isSellSide FROM rfqs
