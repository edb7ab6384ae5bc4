WITH e AS (
    SELECT * FROM ({{story_view}}) v WHERE title IS NOT NULL AND title <> ''
), f AS (
    SELECT 'publication' AS facet, source_name AS value FROM e
    WHERE item_section_type = '🔥 In Markets News'
    UNION ALL
    SELECT 'author', authors FROM e
    WHERE source_name IN ('Northgate Wire') AND item_section_type = '🔥 In Markets News'
    UNION ALL
    SELECT 'category', item_section_type FROM e
    WHERE source_name IN ('Northgate Wire')
), c AS (
    SELECT facet, value, count(*)::BIGINT AS count FROM f
    WHERE value IS NOT NULL AND value <> ''
    GROUP BY facet, value
)
SELECT facet, value, count, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY facet ORDER BY count DESC, value)::BIGINT AS rank
    FROM c
) WHERE rank <= 200
