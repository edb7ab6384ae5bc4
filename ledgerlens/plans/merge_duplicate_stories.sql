SELECT min(id) AS id, post_name, post_author, post_date, item_section_type, item_section,
       item_what_happened, item_why_it_matters, source_name, source_url,
       coalesce(arg_min(title, id) FILTER (title <> ''), arg_min_null(title, id)) AS title,
       coalesce(arg_min(body, id) FILTER (body <> ''), arg_min_null(body, id)) AS body,
       coalesce(arg_min(authors, id) FILTER (authors <> ''), arg_min_null(authors, id)) AS authors,
       coalesce(arg_min(image, id) FILTER (image <> ''), arg_min_null(image, id)) AS image,
       arg_min(publish_date, id) AS publish_date,
       coalesce(arg_min(summary, id) FILTER (summary <> ''), arg_min_null(summary, id)) AS summary,
       arg_min_null(errors, id) AS errors,
       list_sort(list(id))[2:] AS merged_ids
FROM ({{upsert_staged_items}}) s
GROUP BY post_name, post_author, post_date, item_section_type, item_section,
         item_what_happened, item_why_it_matters, source_name, source_url
