WITH
-- include: part_parsed_rfqs
,
-- include: part_dated_rfqs
,
-- include: part_legacy_metric_values
SELECT * FROM legacy_decorated
