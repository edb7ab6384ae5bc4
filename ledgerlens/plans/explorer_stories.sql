SELECT *, 1::BIGINT AS weight
FROM ({{story_view}}) v
WHERE title IS NOT NULL AND title <> ''
