SELECT nullif(post_name, '') AS post_name, nullif(post_author, '') AS post_author,
       nullif(post_date, '') AS post_date, nullif(item_section_type, '') AS item_section_type,
       nullif(item_section, '') AS item_section, nullif(item_what_happened, '') AS item_what_happened,
       nullif(item_why_it_matters, '') AS item_why_it_matters, nullif(source_name, '') AS source_name,
       nullif(source_url, '') AS source_url
FROM staged_items
