WITH c AS (
    SELECT story_id, field, name, arg_min(type, start) AS type, count(*) AS count,
           min(start) AS first_start
    FROM ({{index_mentions}}) k
    GROUP BY story_id, field, name
)
SELECT story_id, name, type,
       sum(CASE field WHEN 'item_what_happened' THEN 4 WHEN 'item_section' THEN 3
                      WHEN 'item_why_it_matters' THEN 3 WHEN 'title' THEN 2 WHEN 'body' THEN 2 END
           * least(count, 3))::DOUBLE AS score,
       bool_or(field = 'item_what_happened') AS in_item_what_happened,
       bool_or(field = 'item_section') AS in_item_section,
       bool_or(field = 'item_why_it_matters') AS in_item_why_it_matters,
       bool_or(field = 'title') AS in_title,
       bool_or(field = 'body') AS in_body,
       min([story_id, CASE field WHEN 'item_what_happened' THEN 0 WHEN 'item_section' THEN 1
                      WHEN 'item_why_it_matters' THEN 2 WHEN 'title' THEN 3 ELSE 4 END,
            first_start]) AS first_seen
FROM c GROUP BY story_id, name, type
