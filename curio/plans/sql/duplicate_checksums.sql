-- Checksums shared by two or more distinct files among succeeded downloads.
SELECT lower(checksum_sha256) AS checksum, count(DISTINCT file_id) AS files, count(DISTINCT project_id) AS projects,
       list_sort(list(DISTINCT file_id)) AS file_ids
FROM fetch_outcomes WHERE coalesce((http_status = 200 AND NOT coalesce(content_type, '') LIKE '%text/html%' AND checksum_sha256 IS NOT NULL), false) GROUP BY 1 HAVING count(DISTINCT file_id) >= 2
