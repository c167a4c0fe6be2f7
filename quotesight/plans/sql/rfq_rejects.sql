WITH
-- include: part_parsed_rfqs
SELECT msg_offset, received_at, value, reason FROM classified WHERE reason IS NOT NULL
