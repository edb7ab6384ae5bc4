WITH f(field) AS (VALUES ('item_what_happened'), ('item_section'), ('item_why_it_matters'),
                         ('title'), ('body')),
present AS (
    SELECT s.id AS story_id, f.field FROM stories s, f
    WHERE CASE f.field WHEN 'item_what_happened' THEN s.item_what_happened
                       WHEN 'item_section' THEN s.item_section
                       WHEN 'item_why_it_matters' THEN s.item_why_it_matters
                       WHEN 'title' THEN s.title ELSE s.body END <> ''
)
SELECT k.* FROM ({{kept_mentions}}) k
WHERE EXISTS (SELECT 1 FROM present p WHERE p.story_id = k.story_id AND p.field = k.field)
