WITH b AS ({{build_entity_index}}),
top AS ({{entity_scores}})
SELECT top.name, top.type, top.story_count, top.total_score,
       list(b.story_id ORDER BY b.score DESC, b.story_id) AS story_ids
FROM top JOIN b ON b.entity_id = top.id
GROUP BY top.id, top.name, top.type, top.story_count, top.total_score
