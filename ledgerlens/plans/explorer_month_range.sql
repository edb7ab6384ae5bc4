WITH e AS (
    SELECT *, coalesce(source_name = 'Northgate Wire', false) AS p,
           coalesce(item_section_type = '🔥 In Markets News', false) AS c,
           coalesce(publish_date >= TIMESTAMP '2025-04-01' AND publish_date < TIMESTAMP '2026-04-01',
                    false) AS m
    FROM ({{explorer_stories}}) s
), f AS (
    SELECT 'publication' AS panel, source_name AS value FROM e WHERE c AND m
    UNION ALL SELECT 'author', authors FROM e WHERE p AND c AND m
    UNION ALL SELECT 'category', item_section_type FROM e WHERE p AND m
    UNION ALL SELECT 'month', strftime(publish_date, '%Y-%m') FROM e WHERE p AND c
)
SELECT panel, value, count(*)::BIGINT AS count FROM f WHERE value <> '' GROUP BY panel, value
UNION ALL
SELECT 'total', 'all', count(*)::BIGINT FROM e WHERE p AND c AND m
