WITH
-- include: part_parsed_rfqs
SELECT * FROM rfqs
