SELECT row_number() OVER (ORDER BY length(body), id)::BIGINT AS rank,
       id, source_name, length(body)::BIGINT AS body_length, body AS body_preview
FROM stories
WHERE body IS NOT NULL AND body <> ''
ORDER BY length(body), id
LIMIT 10
