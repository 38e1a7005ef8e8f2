-- Files table after folding attempts and then expanded archive members.
WITH v AS (SELECT archive_file_id FROM archive_members GROUP BY archive_file_id
              HAVING NOT bool_or(member_name IS NULL) AND NOT bool_or(coalesce(starts_with(member_name, '/') OR regexp_matches(member_name, '(^|/)\.\.(/|$)'), false))
                 AND NOT bool_or(coalesce(declared_size > 524288000, false))),
ar AS (SELECT v.archive_file_id, f.file_name AS archive_name, f.project_id FROM v JOIN catalog_files f ON f.id = v.archive_file_id AND f.status = 'SUCCEEDED'),
tops AS (SELECT archive_file_id, count(DISTINCT regexp_extract(member_name, '^([^/]+)/', 1)) FILTER (WHERE regexp_matches(member_name, '^[^/]+/.')) AS ntop
         FROM archive_members GROUP BY archive_file_id),
ex AS (SELECT m.member_id, m.archive_file_id, ar.project_id,
              CASE WHEN t.ntop = 1 AND regexp_matches(m.member_name, '^[^/]+/.') THEN regexp_replace(m.member_name, '^[^/]+/', '') ELSE m.member_name END AS relative_path,
              ar.archive_name AS asset_url, m.declared_size AS size_bytes, 'SUCCEEDED' AS status
       FROM archive_members m JOIN ar USING (archive_file_id) JOIN tops t USING (archive_file_id)
       WHERE NOT coalesce(m.is_dir, false) AND m.member_name IS NOT NULL),
w0 AS (SELECT project_id, file_name, asset_url, size_bytes, status, error_message, 0 AS k, NULL::TIMESTAMPTZ AS t, id AS a FROM catalog_files
      UNION ALL
      SELECT f.project_id, f.file_name, o.asset_url, o.size_bytes,
             CASE WHEN ok THEN 'SUCCEEDED' WHEN (contains(e, '403') OR contains(e, '401') OR contains(e, '400') OR contains(e, '404') OR contains(e, 'Forbidden') OR contains(e, 'Unauthorized') OR contains(e, 'Bad Request') OR contains(e, 'Not Found') OR contains(e, 'login page')) THEN 'FAILED_LOGIN_REQUIRED' ELSE 'FAILED_SERVER_UNRESPONSIVE' END,
             CASE WHEN ok THEN NULL ELSE o.error_message END, 1, o.recorded_at, o.attempt_id
      FROM (SELECT o.*, coalesce(o.http_status = 200 AND NOT coalesce(o.content_type, '') LIKE '%text/html%' AND o.checksum_sha256 IS NOT NULL, false) AS ok, CASE WHEN coalesce(o.content_type, '') LIKE '%text/html%' AND trim(regexp_replace(coalesce(o.error_message, ''), 'https?://\S*', '', 'g')) = '' THEN 'Received HTML login page instead of file' ELSE regexp_replace(coalesce(o.error_message, ''), 'https?://\S*', '', 'g') END AS e FROM fetch_outcomes o) o JOIN catalog_files f ON f.id = o.file_id),
w AS (SELECT * FROM w0 UNION ALL SELECT project_id, relative_path, asset_url, size_bytes, status, NULL, 2, NULL::TIMESTAMPTZ, member_id FROM ex)
SELECT project_id, file_name,
       arg_max(asset_url, (k, t, a)) FILTER (WHERE asset_url IS NOT NULL) AS asset_url,
       arg_max(size_bytes, (k, t, a)) FILTER (WHERE size_bytes IS NOT NULL) AS size_bytes,
       coalesce(arg_max(status, (k, t, a)) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED_SERVER_UNRESPONSIVE', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')), 'FAILED_SERVER_UNRESPONSIVE') AS status,
       arg_max_null(error_message, (k, t, a)) FILTER (WHERE status IN ('SUCCEEDED', 'FAILED_SERVER_UNRESPONSIVE', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')) AS error_message
FROM w GROUP BY project_id, file_name
