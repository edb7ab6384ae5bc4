SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE title IS NOT NULL AND title <> '')::BIGINT AS with_title,
       round(100.0 * count(*) FILTER (WHERE title IS NOT NULL AND title <> '')
             / nullif(count(*), 0), 1)::DOUBLE AS pct_with_title,
       count(*) FILTER (WHERE body IS NOT NULL AND body <> '')::BIGINT AS with_body,
       round(100.0 * count(*) FILTER (WHERE body IS NOT NULL AND body <> '')
             / nullif(count(*), 0), 1)::DOUBLE AS pct_with_body
FROM stories
