SELECT count(*)::BIGINT AS match_count
FROM stories s JOIN staged_items t
  ON s.post_name = t.post_name
 AND substr(coalesce(s.item_what_happened, ''), 1, 100) = substr(coalesce(t.item_what_happened, ''), 1, 100)
