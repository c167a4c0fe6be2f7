WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_metric_values
SELECT * FROM decorated
