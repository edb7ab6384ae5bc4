SELECT authors, count(*)::BIGINT AS story_count
FROM stories
WHERE authors IS NOT NULL AND authors <> ''
GROUP BY authors
