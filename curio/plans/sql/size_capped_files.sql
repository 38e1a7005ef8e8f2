-- Files of projects whose total size exceeds 1 GiB marked too large, unless succeeded.
WITH t AS (SELECT project_id, sum(coalesce(size_bytes, 0)) AS tot FROM catalog_files GROUP BY project_id)
SELECT f.id AS file_id, t.tot::BIGINT AS project_total_bytes,
       CASE WHEN t.tot > 1073741824 AND coalesce(f.status, '') <> 'SUCCEEDED' THEN 'FAILED_TOO_LARGE' ELSE f.status END AS status,
       CASE WHEN t.tot > 1073741824 AND coalesce(f.status, '') <> 'SUCCEEDED' THEN 'Dataset exceeds size cap of 1.0 GB' ELSE f.error_message END AS error_message
FROM catalog_files f JOIN t USING (project_id)
