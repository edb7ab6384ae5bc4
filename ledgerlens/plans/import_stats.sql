SELECT count(*)::BIGINT AS total_stories,
       count(DISTINCT post_name)::BIGINT AS unique_posts,
       count(DISTINCT item_section)::BIGINT AS unique_sections
FROM stories
