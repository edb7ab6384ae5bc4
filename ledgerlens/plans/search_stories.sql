WITH w AS (
    SELECT id, flatten(list_transform(
        [item_what_happened, item_section, item_why_it_matters, title, body],
        lambda t: list_transform(regexp_extract_all(coalesce(t, ''), '[\p{L}\p{Nd}]+'),
                            lambda x: lower(x)))) AS words
    FROM stories
), q AS (
    SELECT DISTINCT query_id, lower(unnest(regexp_extract_all(query, '[\p{L}\p{Nd}]+'))) AS word
    FROM search_queries
), total AS (
    SELECT count(*) AS n, avg(len(words)) AS a FROM w
), found AS (
    SELECT id, len, word, count(*) AS f
    FROM (SELECT id, len(words) AS len, unnest(words) AS word FROM w)
    WHERE word IN (SELECT word FROM q) GROUP BY id, len, word
), rare AS (
    SELECT word, ln(1 + (n - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM found, total GROUP BY word, n
), scored AS (
    SELECT query_id, id AS story_id,
           round(sum(idf * 2.2 * f / (f + 0.3 + 0.9 * len / a)), 6) AS score
    FROM q JOIN found USING (word) JOIN rare USING (word), total GROUP BY query_id, id
)
SELECT query_id, rank, story_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, story_id)::BIGINT AS rank
    FROM scored
) WHERE rank <= 100
