SELECT (SELECT count(*) FROM ({{entity_table}}) e)::BIGINT AS entities,
       (SELECT count(*) FROM ({{build_entity_index}}) b)::BIGINT AS links
