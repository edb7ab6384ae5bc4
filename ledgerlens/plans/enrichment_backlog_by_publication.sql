WITH p AS (
    SELECT s.source_name, s.publish_date,
           EXISTS (SELECT 1 FROM article_captures c WHERE c.url = s.source_url) AS captured
    FROM stories s
    WHERE s.id IN (SELECT id FROM ({{pending_stories}}) ps)
)
SELECT source_name, count(*)::BIGINT AS pending,
       count(*) FILTER (WHERE captured)::BIGINT AS captured,
       count(*) FILTER (WHERE NOT captured)::BIGINT AS uncaptured,
       min(publish_date) AS oldest_publish_date
FROM p GROUP BY source_name
