WITH m AS (
    SELECT msg_offset, value FROM rfq_messages
    WHERE value IS NOT NULL AND trim(value, E' \t\n\r') <> ''
),
g AS (SELECT value, min(msg_offset) AS firstOffset, count(*) AS copies FROM m GROUP BY value)
SELECT m.msg_offset, g.firstOffset, g.copies FROM m JOIN g USING (value) WHERE m.msg_offset > g.firstOffset
