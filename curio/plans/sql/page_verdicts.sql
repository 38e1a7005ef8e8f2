-- Verdict of every landed result page.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY request_url, body ORDER BY page_id) AS rn,
                  CASE WHEN source_name = 'html_listing' THEN body IS NOT NULL ELSE json_valid(body) END AS parses,
                  CASE WHEN source_name = 'html_listing' THEN true WHEN NOT coalesce(json_valid(body), false) THEN false ELSE CASE source_name
                    WHEN 'zenodo' THEN json_type(body, '$.hits.hits') = 'ARRAY'
                    WHEN 'harvard_dataverse' THEN json_type(body, '$.data.items') = 'ARRAY'
                    WHEN 'syracuse_qdr' THEN json_type(body, '$.data.items') = 'ARRAY'
                    WHEN 'generic_rest' THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) OR coalesce(json_type(body, '$.data.results') = 'ARRAY', false)
                    ELSE false END END AS has_list
           FROM api_pages)
SELECT page_id, CASE WHEN coalesce(http_status <> 200, true) THEN 'http_error'
                     WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
                     WHEN NOT parses THEN 'unparsable'
                     WHEN NOT coalesce(has_list, false) THEN 'wrong_shape'
                     WHEN body IS NOT NULL AND rn > 1 THEN 'duplicate' ELSE 'ok' END AS verdict
FROM p
