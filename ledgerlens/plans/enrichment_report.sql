WITH a AS (
    SELECT r.* FROM ({{pending_stories}}) p JOIN ({{resolved_attempts}}) r ON r.url = p.source_url
)
SELECT count(*)::BIGINT AS attempted,
       count(*) FILTER (WHERE success)::BIGINT AS succeeded,
       (count(*) - count(*) FILTER (WHERE success))::BIGINT AS failed,
       count(*) FILTER (WHERE tier = 'fallback')::BIGINT AS fallback_used,
       round(100.0 * count(*) FILTER (WHERE success) / nullif(count(*), 0), 1)::DOUBLE AS success_pct
FROM a
