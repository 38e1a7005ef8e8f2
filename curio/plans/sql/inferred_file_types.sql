-- File types, coarse types from the URL path where missing.
WITH u AS (SELECT id, file_type, asset_url,
  lower(coalesce(regexp_extract(regexp_extract(asset_url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1), '[^/]\.([^./]+)/*$', 1), '')) AS ext
  FROM catalog_files)
SELECT id AS file_id, coalesce(file_type, CASE
  WHEN asset_url IS NULL THEN 'unknown'
  WHEN ext = 'qdpx' THEN 'qdpx' WHEN ext = 'qdp' THEN 'qdp'
  WHEN ext IN ('zip', 'tar', 'gz', 'tgz') THEN 'archive'
  WHEN ext IN ('pdf', 'docx', 'doc') THEN 'document' ELSE 'unknown' END) AS file_type
FROM u
