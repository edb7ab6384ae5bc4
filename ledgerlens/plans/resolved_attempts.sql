WITH latest AS (
    SELECT url, tier,
           arg_max({'capture_id': capture_id, 'error': error, 'has_html': html IS NOT NULL},
                   [epoch_us(fetched_at), capture_id]) AS a
    FROM article_captures GROUP BY url, tier
), per_url AS (
    SELECT p.url, p.a AS p, f.a AS f
    FROM latest p LEFT JOIN latest f ON f.url = p.url AND f.tier = 'fallback'
    WHERE p.tier = 'primary'
)
SELECT url,
       CASE WHEN regexp_matches(coalesce(p.error, ''), '401|403') AND f IS NOT NULL
            THEN f.capture_id ELSE p.capture_id END AS capture_id,
       CASE WHEN regexp_matches(coalesce(p.error, ''), '401|403') AND f IS NOT NULL
            THEN 'fallback' ELSE 'primary' END AS tier,
       CASE WHEN regexp_matches(coalesce(p.error, ''), '401|403') AND f IS NOT NULL
            THEN f.error IS NULL AND f.has_html ELSE p.error IS NULL AND p.has_html END AS success,
       CASE WHEN regexp_matches(coalesce(p.error, ''), '401|403') AND f IS NOT NULL
            THEN f.error ELSE p.error END AS error
FROM per_url
