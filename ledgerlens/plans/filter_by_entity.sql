WITH e AS (
    SELECT * FROM ({{story_view}}) v WHERE title IS NOT NULL AND title <> ''
), top AS ({{entity_scores}}),
b AS ({{build_entity_index}}),
hit AS (
    SELECT DISTINCT b.story_id FROM b JOIN top ON top.id = b.entity_id WHERE top.name = 'Varenna'
)
SELECT id, source_name FROM e
WHERE (SELECT count(*) FROM hit) = 0 OR id IN (SELECT story_id FROM hit)
