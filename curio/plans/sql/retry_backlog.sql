-- Files whose last attempt failed retryably, with fewer than four attempts.
WITH l AS (SELECT file_id, arg_max(fetch_outcomes, (recorded_at, attempt_id)) AS a, count(DISTINCT attempt) AS attempts FROM fetch_outcomes GROUP BY file_id),
x AS (SELECT file_id, attempts, a.* EXCLUDE (file_id) FROM l),
y AS (SELECT *, coalesce((http_status = 200 AND NOT coalesce(content_type, '') LIKE '%text/html%' AND checksum_sha256 IS NOT NULL), false) AS ok, CASE WHEN coalesce(content_type, '') LIKE '%text/html%' AND trim(regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g')) = '' THEN 'Received HTML login page instead of file' ELSE regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g') END AS err FROM x)
SELECT file_id, project_id, attempts::INT AS attempts, error_message AS last_error FROM y
WHERE NOT ok AND ((contains(err, 'name resolution') OR contains(err, 'timed out') OR contains(err, 'ConnectError') OR contains(err, 'RemoteProtocolError') OR contains(err, 'Server disconnected')) OR NOT (contains(err, '403') OR contains(err, '401') OR contains(err, '400') OR contains(err, '404') OR contains(err, 'Forbidden') OR contains(err, 'Unauthorized') OR contains(err, 'Bad Request') OR contains(err, 'Not Found') OR contains(err, 'login page'))) AND attempts < 4
  AND file_id NOT IN (SELECT id FROM catalog_files WHERE status = 'SUCCEEDED')
