SELECT id, source_url
FROM stories
WHERE source_url IS NOT NULL AND source_url <> ''
  AND ((errors IS NOT NULL AND errors <> '')
       OR title IS NULL OR title = '' OR body IS NULL OR body = ''
       OR authors IS NULL OR authors = '' OR image IS NULL OR image = ''
       OR summary IS NULL OR summary = '' OR publish_date IS NULL)
