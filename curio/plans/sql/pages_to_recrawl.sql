-- Result pages with no landed copy that is 200 and well-formed.
WITH p AS (SELECT *, coalesce(http_status = 200 AND CASE WHEN coalesce(content_type, '') LIKE '%html%' THEN body IS NOT NULL ELSE coalesce(json_valid(body), false) END, false) AS good FROM api_pages)
SELECT source_name, query_string, page_no, count(*) AS attempts, arg_max(http_status, (fetched_at, page_id)) AS last_status
FROM p GROUP BY ALL HAVING NOT bool_or(good)
