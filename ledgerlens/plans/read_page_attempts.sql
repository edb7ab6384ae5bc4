WITH c AS (
    SELECT DISTINCT * FROM page_captures WHERE attempt <= 3
), k AS (
    SELECT url,
           coalesce(arg_min(capture_id, [attempt, capture_id])
                        FILTER (WHERE error IS NULL AND html IS NOT NULL),
                    arg_max(capture_id, [attempt, capture_id])
                        FILTER (WHERE NOT (error IS NULL AND html IS NOT NULL))) AS capture_id
    FROM c GROUP BY url
)
SELECT c.url, c.capture_id, c.page_kind, c.attempt, c.fetched_at,
       CASE WHEN c.error IS NULL AND c.html IS NOT NULL THEN c.html END AS html,
       CASE WHEN c.error IS NULL AND c.html IS NOT NULL THEN NULL ELSE c.error END AS error
FROM c JOIN k ON c.url = k.url AND c.capture_id = k.capture_id
