WITH c AS (
    SELECT DISTINCT capture_id, url, tier, error, html IS NULL AS no_html FROM article_captures
)
SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host,
       tier,
       count(*)::BIGINT AS captures,
       count(*) FILTER (WHERE error IS NOT NULL OR no_html)::BIGINT AS failures,
       count(*) FILTER (WHERE regexp_matches(coalesce(error, ''), '401|403'))::BIGINT AS refused,
       count(*) FILTER (WHERE error = 'timeout')::BIGINT AS timeouts,
       (count(*) FILTER (WHERE error IS NOT NULL OR no_html))::DOUBLE / count(*) AS failure_rate
FROM c
GROUP BY 1, 2
