WITH b AS ({{build_entity_index}})
SELECT s.source_name, b.entity_id, count(*)::BIGINT AS story_count, sum(b.score)::DOUBLE AS score_sum
FROM b JOIN stories s ON s.id = b.story_id
WHERE s.source_name IS NOT NULL AND s.source_name <> ''
GROUP BY 1, 2
