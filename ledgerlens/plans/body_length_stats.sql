SELECT count(*)::BIGINT AS total_with_body,
       avg(length(body))::DOUBLE AS avg_length,
       min(length(body))::BIGINT AS min_length,
       max(length(body))::BIGINT AS max_length,
       quantile_cont(length(body), 0.5)::DOUBLE AS median_length
FROM stories
WHERE body IS NOT NULL AND body <> ''
