SELECT row_number() OVER (ORDER BY line_id)::BIGINT AS id,
       post_name, post_author, post_date, item_section_type, item_section, item_what_happened,
       item_why_it_matters, source_name, source_url,
       NULL::VARCHAR AS title, NULL::VARCHAR AS body, NULL::VARCHAR AS authors,
       NULL::VARCHAR AS image, NULL::TIMESTAMP AS publish_date, NULL::VARCHAR AS summary,
       NULL::VARCHAR AS errors
FROM staged_items
