-- Projects with an unfinished file, with all their downloadable files by id.
WITH pend AS (SELECT * FROM catalog_projects WHERE id IN (SELECT project_id FROM catalog_files WHERE asset_url IS NOT NULL AND coalesce(status, '') <> 'SUCCEEDED')),
nf AS (SELECT project_id, list({'file_id': id, 'asset_url': asset_url, 'file_name': file_name, 'size_bytes': size_bytes, 'status': status} ORDER BY id) AS files
       FROM catalog_files WHERE coalesce(asset_url, '') <> '' GROUP BY project_id)
SELECT p.id AS project_id, p.repository_id, coalesce(nf.files, []) AS files FROM pend p LEFT JOIN nf ON nf.project_id = p.id
