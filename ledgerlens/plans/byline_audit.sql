SELECT authors, count(*)::BIGINT AS story_count
FROM stories
GROUP BY authors
