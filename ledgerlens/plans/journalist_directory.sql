WITH parts AS (
    SELECT id, source_name, publish_date,
           regexp_replace(unnest(string_split(authors, ',')), '^\s+|\s+$', '', 'g') AS part
    FROM ({{clean_stories}}) s
), people AS (
    SELECT * FROM parts
    WHERE part <> '' AND NOT EXISTS (
        SELECT 1 FROM author_patterns p WHERE parts.part LIKE p.pattern ESCAPE '\')
)
SELECT lower(part) AS name, count(DISTINCT id)::BIGINT AS story_count,
       count(DISTINCT nullif(source_name, ''))::BIGINT AS publications,
       min(publish_date) AS first_date, max(publish_date) AS last_date
FROM people GROUP BY lower(part)
