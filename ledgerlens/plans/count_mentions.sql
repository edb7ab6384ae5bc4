SELECT story_id, field, name, arg_min(type, start) AS type, count(*)::BIGINT AS count,
       min(start) AS first_start
FROM ({{kept_mentions}}) k
GROUP BY story_id, field, name
