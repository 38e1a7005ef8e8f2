-- Projects, files and files per status.
SELECT 'projects' AS metric, (SELECT count(*) FROM catalog_projects) AS n
UNION ALL SELECT 'files', count(*) FROM catalog_files
UNION ALL SELECT s, (SELECT count(*) FROM catalog_files WHERE status = s)
FROM (VALUES ('SUCCEEDED'), ('FAILED_SERVER_UNRESPONSIVE'), ('FAILED_LOGIN_REQUIRED'), ('FAILED_TOO_LARGE'), ('SKIPPED'), ('UNKNOWN'), ('RESUMABLE')) v(s)
