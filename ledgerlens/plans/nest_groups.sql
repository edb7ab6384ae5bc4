WITH e AS (
    SELECT * FROM ({{story_view}}) v WHERE title IS NOT NULL AND title <> ''
), leaves AS (
    SELECT item_section_type, source_name, list(id ORDER BY id) AS story_ids
    FROM e GROUP BY item_section_type, source_name
)
SELECT item_section_type AS category,
       list({'source_name': source_name, 'story_ids': story_ids}
            ORDER BY source_name ASC NULLS FIRST) AS groups
FROM leaves
GROUP BY item_section_type
