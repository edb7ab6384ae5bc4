SELECT source_name, count(*)::BIGINT AS story_count
FROM stories
WHERE source_name IS NOT NULL AND source_name <> ''
GROUP BY source_name
