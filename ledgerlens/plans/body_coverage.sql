SELECT source_name,
       count(*)::BIGINT AS total_stories,
       count(*) FILTER (WHERE body IS NOT NULL AND body <> '')::BIGINT AS stories_with_body,
       round(100.0 * count(*) FILTER (WHERE body IS NOT NULL AND body <> '') / count(*), 2)::DOUBLE
           AS percentage_with_body
FROM stories
WHERE source_name IS NOT NULL AND source_name <> ''
GROUP BY source_name
HAVING count(*) >= 5
