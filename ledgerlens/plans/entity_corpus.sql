SELECT story_id, field, text FROM (
    SELECT id AS story_id, 'item_what_happened' AS field, item_what_happened AS text FROM stories
    UNION ALL SELECT id, 'item_section', item_section FROM stories
    UNION ALL SELECT id, 'item_why_it_matters', item_why_it_matters FROM stories
    UNION ALL SELECT id, 'title', title FROM stories
    UNION ALL SELECT id, 'body', body FROM stories
) WHERE text IS NOT NULL AND text <> ''
