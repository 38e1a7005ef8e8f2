-- Files whose catalogue status or size disagrees with their last successful attempt.
WITH good AS (SELECT * FROM fetch_outcomes WHERE http_status = 200 AND checksum_sha256 IS NOT NULL AND coalesce(content_type, '') NOT LIKE '%text/html%'),
last AS (SELECT file_id, size_bytes FROM good QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY recorded_at DESC, attempt_id DESC) = 1),
checked AS (
  SELECT f.id AS file_id,
         CASE WHEN f.status = 'SUCCEEDED' AND l.file_id IS NULL THEN 'unproven_success'
              WHEN f.status IS DISTINCT FROM 'SUCCEEDED' AND l.file_id IS NOT NULL THEN 'missed_success'
              WHEN f.status = 'SUCCEEDED' AND f.size_bytes <> l.size_bytes THEN 'size_differs' END AS finding,
         f.size_bytes AS catalog_bytes, l.size_bytes AS proof_bytes
  FROM catalog_files f LEFT JOIN last l ON l.file_id = f.id)
SELECT * FROM checked WHERE finding IS NOT NULL
UNION ALL
SELECT a.file_id, 'not_catalogued', NULL, l.size_bytes
FROM (SELECT DISTINCT file_id FROM fetch_outcomes WHERE file_id NOT IN (SELECT id FROM catalog_files)) a LEFT JOIN last l USING (file_id)
