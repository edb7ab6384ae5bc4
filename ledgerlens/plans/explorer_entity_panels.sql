WITH e AS (
    SELECT *, coalesce(source_name = 'Northgate Wire', false) AS p,
           coalesce(item_section_type = '🔥 In Markets News', false) AS c
    FROM ({{explorer_stories}}) s
), top AS ({{entity_scores}}),
b AS ({{build_entity_index}}),
n AS (SELECT DISTINCT top.name, b.story_id FROM top JOIN b ON b.entity_id = top.id),
f AS (
    SELECT n.name, e.* FROM n JOIN e ON e.id = n.story_id
), v AS (
    SELECT name, 'publication' AS panel, source_name AS value FROM f WHERE c
    UNION ALL SELECT name, 'author', authors FROM f WHERE p AND c
    UNION ALL SELECT name, 'category', item_section_type FROM f WHERE p
)
SELECT name, panel, value, count(*)::BIGINT AS count FROM v WHERE value <> ''
GROUP BY name, panel, value
UNION ALL
SELECT name, 'total', 'all', (SELECT count(*) FROM f WHERE f.name = t.name AND p AND c)::BIGINT
FROM (SELECT DISTINCT name FROM top) t
