SELECT row_number() OVER (ORDER BY count DESC, id)::BIGINT AS rank, id, name, type, count
FROM ({{entity_table}}) e
ORDER BY count DESC, id
LIMIT 20
