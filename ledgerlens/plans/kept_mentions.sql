SELECT story_id, field, start, name, type FROM (
    SELECT DISTINCT story_id, field, start,
           regexp_replace(text, '^\s+|\s+$', '', 'g') AS name,
           CASE label WHEN 'PERSON' THEN 'person' WHEN 'ORG' THEN 'organization'
                      WHEN 'GPE' THEN 'location' WHEN 'PRODUCT' THEN 'product'
                      WHEN 'EVENT' THEN 'event' END AS type
    FROM mentions
) m
WHERE type IS NOT NULL
  AND length(name) >= 3
  AND regexp_matches(name, '^\p{Lu}')
  AND lower(name) NOT IN (
      'the', 'a', 'an', 'and', 'or', 'but', 'in', 'on', 'at', 'to', 'for', 'of', 'with', 'by',
      'from', 'as', 'is', 'was', 'are', 'were', 'be', 'been', 'have', 'has', 'had', 'do', 'does',
      'did', 'will', 'would', 'could', 'should', 'may', 'might', 'must', 'can', 'this', 'that',
      'these', 'those', 'it', 'its', 'they', 'them', 'their', 'there', 'here', 'where', 'when',
      'what', 'who', 'which', 'how', 'why', 'today', 'yesterday', 'tomorrow', 'now', 'then',
      'ago', 'later')
