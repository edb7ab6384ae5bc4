WITH b AS ({{build_entity_index}}),
e AS ({{entity_table}}),
t AS (
    SELECT e.id, e.name, e.type, e.count AS story_count, round(sum(b.score), 1)::DOUBLE AS total_score
    FROM e JOIN b ON b.entity_id = e.id
    WHERE e.active
    GROUP BY e.id, e.name, e.type, e.count
)
SELECT id, name, type, story_count, total_score,
       row_number() OVER (ORDER BY total_score DESC, id)::BIGINT AS rank
FROM t
ORDER BY total_score DESC, id
LIMIT 1000
