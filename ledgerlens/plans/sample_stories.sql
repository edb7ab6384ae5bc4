SELECT id, post_name, item_section_type, item_section, source_name
FROM stories
ORDER BY id
LIMIT 5
