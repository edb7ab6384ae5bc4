WITH c AS ({{count_mentions}}),
s AS (
    SELECT story_id, name, type,
           min([story_id, CASE field WHEN 'item_what_happened' THEN 0 WHEN 'item_section' THEN 1
                          WHEN 'item_why_it_matters' THEN 2 WHEN 'title' THEN 3 ELSE 4 END,
                first_start]) AS first_seen
    FROM c GROUP BY story_id, name, type
)
SELECT row_number() OVER (ORDER BY min(first_seen), name, type)::BIGINT AS id,
       name, type, count(*)::BIGINT AS count, true AS active
FROM s GROUP BY name, type
