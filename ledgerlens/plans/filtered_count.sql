SELECT count(*)::BIGINT AS story_count
FROM ({{story_view}}) v
WHERE title IS NOT NULL AND title <> ''
  AND source_name IN ('Northgate Wire')
  AND item_section_type = '🔥 In Markets News'
