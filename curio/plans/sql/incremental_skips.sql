-- Incremental policy: skip files stored as SKIPPED or SUCCEEDED, and files on the opted-out host.
WITH k AS (SELECT project_id, asset_url AS key, id, status FROM catalog_files WHERE asset_url IS NOT NULL AND status IS NOT NULL AND status <> 'UNKNOWN'
           UNION ALL SELECT project_id, file_name, id, status FROM catalog_files WHERE file_name IS NOT NULL AND status IS NOT NULL AND status <> 'UNKNOWN'),
s AS (SELECT project_id, key, arg_min(status, id) AS st FROM k GROUP BY ALL),
r AS (SELECT f.*, coalesce(su.st, sn.st) AS prior_status FROM catalog_files f
      LEFT JOIN s su ON su.project_id = f.project_id AND su.key = f.asset_url
      LEFT JOIN s sn ON sn.project_id = f.project_id AND sn.key = f.file_name),
d AS (SELECT *, (coalesce(prior_status IN ('SKIPPED', 'SUCCEEDED'), false) OR coalesce(contains(asset_url, 'archive.example.ac.uk'), false)) AS skip FROM r)
SELECT id AS file_id, skip, CASE WHEN skip AND coalesce(status, '') <> 'SUCCEEDED' THEN 'SKIPPED' ELSE status END AS status FROM d
