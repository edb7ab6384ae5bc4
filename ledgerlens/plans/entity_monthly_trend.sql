WITH b AS ({{build_entity_index}}),
v AS (SELECT id, date_trunc('month', publish_date)::TIMESTAMP AS month
      FROM ({{story_view}}) sv WHERE publish_date IS NOT NULL)
SELECT b.entity_id, v.month, count(*)::BIGINT AS story_count, sum(b.score)::DOUBLE AS score_sum
FROM b JOIN v ON v.id = b.story_id
GROUP BY 1, 2
