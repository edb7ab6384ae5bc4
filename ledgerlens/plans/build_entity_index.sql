SELECT s.story_id, e.id AS entity_id, s.name, s.type, s.score,
       s.in_item_what_happened, s.in_item_section, s.in_item_why_it_matters, s.in_title, s.in_body
FROM ({{index_scored}}) s JOIN ({{entity_table}}) e ON s.name = e.name AND s.type = e.type
