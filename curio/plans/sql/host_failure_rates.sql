-- Share of files per host whose last attempt failed.
WITH l AS (SELECT file_id, arg_max(fetch_outcomes, (recorded_at, attempt_id)) AS a, count(DISTINCT attempt) AS attempts FROM fetch_outcomes GROUP BY file_id),
x AS (SELECT file_id, attempts, a.* EXCLUDE (file_id) FROM l),
y AS (SELECT *, coalesce((http_status = 200 AND NOT coalesce(content_type, '') LIKE '%text/html%' AND checksum_sha256 IS NOT NULL), false) AS ok, CASE WHEN coalesce(content_type, '') LIKE '%text/html%' AND trim(regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g')) = '' THEN 'Received HTML login page instead of file' ELSE regexp_replace(coalesce(error_message, ''), 'https?://\S*', '', 'g') END AS err FROM x)
SELECT CASE WHEN asset_url IS NULL THEN NULL ELSE lower(regexp_replace(regexp_replace(regexp_extract(asset_url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) END AS host,
       count(*) AS files, count(*) FILTER (WHERE NOT ok) AS failed,
       (count(*) FILTER (WHERE NOT ok))::DOUBLE / count(*) AS failure_rate,
       count(*) FILTER (WHERE NOT ok AND (contains(err, '403') OR contains(err, '401') OR contains(err, '400') OR contains(err, '404') OR contains(err, 'Forbidden') OR contains(err, 'Unauthorized') OR contains(err, 'Bad Request') OR contains(err, 'Not Found') OR contains(err, 'login page'))) AS login_required
FROM y GROUP BY 1
