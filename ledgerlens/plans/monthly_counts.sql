WITH axis AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-06-01',
                                  INTERVAL 1 MONTH)) AS month
), e AS (
    SELECT date_trunc('month', publish_date)::TIMESTAMP AS month
    FROM ({{story_view}}) v
    WHERE title IS NOT NULL AND title <> ''
      AND publish_date >= TIMESTAMP '2025-01-01' AND publish_date < TIMESTAMP '2026-07-01'
)
SELECT axis.month, (SELECT count(*) FROM e WHERE e.month = axis.month)::BIGINT AS story_count
FROM axis
