SELECT story_id, field, start, name, type FROM ({{kept_mentions}}) k
