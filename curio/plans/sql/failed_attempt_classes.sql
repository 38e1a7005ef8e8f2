-- Failure class, retryability and suppression of every failed attempt.
WITH e AS (SELECT attempt_id, CASE WHEN coalesce(content_type, '') LIKE '%text/html%' AND trim(regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g')) = '' THEN 'Received HTML login page instead of file' ELSE regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g') END AS err FROM fetch_outcomes WHERE NOT coalesce((http_status = 200 AND NOT coalesce(content_type, '') LIKE '%text/html%' AND checksum_sha256 IS NOT NULL), false))
SELECT attempt_id,
       CASE WHEN (contains(err, '403') OR contains(err, '401') OR contains(err, '400') OR contains(err, '404') OR contains(err, 'Forbidden') OR contains(err, 'Unauthorized') OR contains(err, 'Bad Request') OR contains(err, 'Not Found') OR contains(err, 'login page')) THEN 'FAILED_LOGIN_REQUIRED' ELSE 'FAILED_SERVER_UNRESPONSIVE' END AS status,
       (contains(err, 'name resolution') OR contains(err, 'timed out') OR contains(err, 'ConnectError') OR contains(err, 'RemoteProtocolError') OR contains(err, 'Server disconnected')) AS retryable,
       (trim(err) = '' OR (contains(err, '403') OR contains(err, '401') OR contains(err, '400') OR contains(err, '404') OR contains(err, 'Forbidden') OR contains(err, 'Unauthorized') OR contains(err, 'Bad Request') OR contains(err, 'Not Found') OR contains(err, 'login page')) OR (contains(err, 'name resolution') OR contains(err, 'timed out') OR contains(err, 'ConnectError') OR contains(err, 'RemoteProtocolError') OR contains(err, 'Server disconnected'))) AS suppressed
FROM e
