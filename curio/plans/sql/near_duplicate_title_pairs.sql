-- Pairs of projects whose title word-pair sets have Jaccard similarity of at least 0.8.
WITH w AS (
  SELECT id, list_filter(string_split(trim(regexp_replace(lower(regexp_replace(title, '<[^>]*>', ' ', 'g')), '[^\p{L}\p{N}]+', ' ', 'g')), ' '), lambda x: x <> '') AS words
  FROM catalog_projects WHERE title IS NOT NULL
), t AS (
  SELECT id, list_distinct(CASE WHEN len(words) = 1 THEN words
                                WHEN len(words) > 1 THEN list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
                                ELSE [] END) AS tokens
  FROM w
), x AS (SELECT id, unnest(tokens) AS tok FROM t),
n AS (SELECT id, len(tokens) AS n FROM t WHERE len(tokens) > 0),
i AS (SELECT a.id AS id_a, b.id AS id_b, count(*) AS inter FROM x a JOIN x b ON a.tok = b.tok AND a.id < b.id GROUP BY 1, 2)
SELECT id_a, id_b, inter / (na.n + nb.n - inter) AS jaccard
FROM i JOIN n na ON na.id = i.id_a JOIN n nb ON nb.id = i.id_b
WHERE inter * 5 >= (na.n + nb.n - inter) * 4
