SELECT row_number() OVER (ORDER BY length(body) DESC, id)::BIGINT AS rank,
       id, source_name, length(body)::BIGINT AS body_length,
       substr(body, 1, 100) || '...' AS body_preview
FROM stories
WHERE body IS NOT NULL AND body <> ''
ORDER BY length(body) DESC, id
LIMIT 10
