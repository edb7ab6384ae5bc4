SELECT count(*)::BIGINT AS total_stories,
       count(DISTINCT post_name)::BIGINT AS unique_posts,
       count(DISTINCT source_name)::BIGINT AS unique_sources,
       count(*) FILTER (WHERE source_url IS NOT NULL AND source_url <> '')::BIGINT AS stories_with_url,
       count(*) FILTER (WHERE title IS NOT NULL AND title <> '')::BIGINT AS stories_with_title,
       count(*) FILTER (WHERE body IS NOT NULL AND body <> '')::BIGINT AS stories_with_body,
       count(*) FILTER (WHERE authors IS NOT NULL AND authors <> '')::BIGINT AS stories_with_authors,
       count(*) FILTER (WHERE image IS NOT NULL AND image <> '')::BIGINT AS stories_with_image,
       count(*) FILTER (WHERE errors IS NOT NULL AND errors <> '')::BIGINT AS stories_with_errors
FROM stories
