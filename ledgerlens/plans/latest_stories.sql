SELECT row_number() OVER (ORDER BY coalesce(publish_date, TIMESTAMP '1970-01-01') DESC, id)::BIGINT
           AS rank,
       id, publish_date
FROM ({{story_view}}) v
WHERE title IS NOT NULL AND title <> ''
ORDER BY coalesce(publish_date, TIMESTAMP '1970-01-01') DESC, id
LIMIT 100
