WITH b AS ({{build_entity_index}}),
v AS (SELECT id, date_trunc('month', publish_date)::TIMESTAMP AS month
      FROM ({{story_view}}) sv WHERE publish_date IS NOT NULL)
SELECT b.entity_id, min(v.month) AS first_month, max(v.month) AS last_month,
       count(*)::BIGINT AS dated_stories
FROM b JOIN v ON v.id = b.story_id
GROUP BY b.entity_id
