SELECT post_name,
       count(*)::BIGINT AS items,
       count(DISTINCT item_section_type)::BIGINT AS categories,
       count(*) FILTER (WHERE source_url IS NOT NULL AND source_url <> '')::BIGINT AS with_source,
       min(id) AS first_id,
       max(id) AS last_id
FROM stories
WHERE post_name IS NOT NULL
GROUP BY post_name
