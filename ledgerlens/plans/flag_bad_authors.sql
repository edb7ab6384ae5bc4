SELECT s.id, s.authors, count(DISTINCT p.pattern)::BIGINT AS pattern_count
FROM stories s JOIN author_patterns p ON s.authors LIKE p.pattern ESCAPE '\'
WHERE s.authors IS NOT NULL
GROUP BY s.id, s.authors
