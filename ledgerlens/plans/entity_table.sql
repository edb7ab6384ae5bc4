SELECT row_number() OVER (ORDER BY min(first_seen), name, type)::BIGINT AS id,
       name, type, count(*)::BIGINT AS count, true AS active
FROM ({{index_scored}}) s GROUP BY name, type
