-- File statuses from the latest attempt of any file sharing (project, file name).
WITH l AS (SELECT file_id, max((recorded_at, attempt_id, coalesce(http_status = 200 AND checksum_sha256 IS NOT NULL, false))) AS l FROM fetch_outcomes GROUP BY file_id),
u AS (SELECT f.project_id, f.file_name, max(l.l) AS l FROM l JOIN catalog_files f ON f.id = l.file_id GROUP BY ALL)
SELECT f.id AS file_id, coalesce(CASE WHEN u.l IS NULL THEN NULL WHEN struct_extract(u.l, 3) THEN 'SUCCEEDED' ELSE 'FAILED_SERVER_UNRESPONSIVE' END, f.status) AS status, f.error_message
FROM catalog_files f LEFT JOIN u ON u.project_id = f.project_id AND u.file_name = f.file_name
