SELECT line_id, count(*)::BIGINT AS row_count, count(DISTINCT t)::BIGINT AS distinct_rows
FROM staged_items t
GROUP BY line_id
HAVING line_id IS NULL OR count(*) > 1
