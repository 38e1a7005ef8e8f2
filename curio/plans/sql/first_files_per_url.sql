-- Files that are the first (lowest id) of their URL within their project.
SELECT id AS file_id, project_id, asset_url FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id, asset_url ORDER BY id) AS rn FROM catalog_files)
WHERE asset_url IS NULL OR rn = 1
