-- The first quarter (at least one) of the work queue is selected.
WITH pend AS (SELECT * FROM catalog_projects WHERE id IN (SELECT project_id FROM catalog_files WHERE asset_url IS NOT NULL AND coalesce(status, '') <> 'SUCCEEDED')),
q AS (SELECT DISTINCT id AS project_id, 'collected' AS origin, 0 AS r FROM catalog_projects WHERE repository_id = 1
      UNION ALL SELECT id, 'pending', 1 FROM pend WHERE id NOT IN (SELECT id FROM catalog_projects WHERE repository_id = 1)),
n AS (SELECT row_number() OVER (ORDER BY r, project_id) - 1 AS seq, project_id, origin FROM q)
SELECT seq, project_id, seq < greatest(1, floor((SELECT count(*) FROM n) * 25 / 100.0)) AS selected FROM n
