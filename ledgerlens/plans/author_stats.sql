WITH groups AS (
    SELECT authors, count(*) AS story_count
    FROM stories
    WHERE authors IS NOT NULL AND authors <> ''
    GROUP BY authors
)
SELECT count(*)::BIGINT AS unique_authors,
       count(*)::BIGINT AS stories_with_authors,
       avg(story_count)::DOUBLE AS avg_stories_per_author,
       coalesce(sum(story_count), 0)::BIGINT AS authored_story_count
FROM groups
