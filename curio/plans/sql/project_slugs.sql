-- URL-safe slug of every project from its title, else its folder, else 'dataset'.
WITH s AS (SELECT id, CASE WHEN coalesce(title, '') <> '' THEN title WHEN coalesce(download_project_folder, '') <> '' THEN download_project_folder END AS src FROM catalog_projects)
SELECT id AS project_id, CASE WHEN src IS NULL THEN 'dataset' ELSE
  regexp_replace(regexp_replace(regexp_replace(lower(trim(src)), '[^a-z0-9\-\s]', '', 'g'), '\s+', '-', 'g'), '^-+|-+$', '', 'g') END AS dataset_slug
FROM s
