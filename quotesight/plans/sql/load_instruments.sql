WITH
-- include: part_static
SELECT * FROM instruments
