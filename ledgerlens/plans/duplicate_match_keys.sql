SELECT post_name,
       substr(coalesce(item_what_happened, ''), 1, 100) AS key_passage,
       count(*)::BIGINT AS story_count,
       list(id ORDER BY id) AS story_ids
FROM stories
WHERE post_name IS NOT NULL
GROUP BY post_name, substr(coalesce(item_what_happened, ''), 1, 100)
HAVING count(*) >= 2
