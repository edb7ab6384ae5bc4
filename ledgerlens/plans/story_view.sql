SELECT id, post_name, item_section_type, item_section, item_what_happened, item_why_it_matters,
       source_name, source_url, title, authors, image, post_date,
       coalesce(publish_date,
                CASE WHEN regexp_full_match(trim(regexp_replace(post_date, '\s+', ' ', 'g')),
                         '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
                     THEN try_strptime(trim(regexp_replace(post_date, '\s+', ' ', 'g')), '%b %d, %Y')
                     WHEN regexp_full_match(trim(regexp_replace(post_date, '\s+', ' ', 'g')),
                         '[0-9]{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4}')
                     THEN try_strptime(trim(regexp_replace(post_date, '\s+', ' ', 'g')), '%d %b %Y')
                END::TIMESTAMP) AS publish_date
FROM stories
