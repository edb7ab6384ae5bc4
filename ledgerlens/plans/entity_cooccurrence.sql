WITH b AS ({{build_entity_index}})
SELECT x.entity_id AS entity_a, y.entity_id AS entity_b, count(*)::BIGINT AS shared_stories,
       sum(least(x.score, y.score))::DOUBLE AS weight
FROM b x JOIN b y ON x.story_id = y.story_id AND x.entity_id < y.entity_id
GROUP BY 1, 2
HAVING count(*) >= 2
