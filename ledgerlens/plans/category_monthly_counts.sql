SELECT item_section_type, date_trunc('month', publish_date)::TIMESTAMP AS month,
       count(*)::BIGINT AS story_count
FROM ({{story_view}}) v
WHERE publish_date IS NOT NULL
GROUP BY 1, 2
