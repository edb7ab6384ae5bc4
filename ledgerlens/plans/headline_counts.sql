SELECT item_section, count(*)::BIGINT AS story_count
FROM stories
WHERE item_section IS NOT NULL AND item_section <> ''
GROUP BY item_section
