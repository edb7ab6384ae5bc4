SELECT id, item_section_type,
       CASE item_section_type
           WHEN '⚖️ In Courts News' THEN 'Courts'
           WHEN '🛡️ In Security News' THEN 'Security'
           WHEN '👊🏼 In Labor News' THEN 'Labor'
           WHEN '📊 In Polling News' THEN 'Polling'
           ELSE item_section_type
       END AS category_label
FROM stories
