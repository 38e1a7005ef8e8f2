-- Datasets, files, bytes and restricted files of pending downloads.
WITH pend AS (SELECT * FROM catalog_projects WHERE id IN (SELECT project_id FROM catalog_files WHERE asset_url IS NOT NULL AND coalesce(status, '') <> 'SUCCEEDED')),
f AS (SELECT * FROM catalog_files WHERE coalesce(asset_url, '') <> '' AND project_id IN (SELECT id FROM pend)),
a AS (SELECT (SELECT count(*) FROM pend) AS datasets, count(*) AS files, coalesce(sum(coalesce(size_bytes, 0)), 0)::BIGINT AS total_bytes,
             count(*) FILTER (WHERE lower(regexp_replace(regexp_replace(regexp_extract(asset_url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) = 'dataverse.example.edu') AS restricted_files FROM f)
SELECT datasets, files, total_bytes, restricted_files,
       CASE WHEN total_bytes <= 0 THEN 'unknown'
            WHEN total_bytes >= 1024::BIGINT^5 THEN printf('%.1f PB', total_bytes / 1024::DOUBLE^5)
            WHEN total_bytes >= 1024::BIGINT^4 THEN printf('%.1f TB', total_bytes / 1024::DOUBLE^4)
            WHEN total_bytes >= 1024::BIGINT^3 THEN printf('%.1f GB', total_bytes / 1024::DOUBLE^3)
            WHEN total_bytes >= 1024::BIGINT^2 THEN printf('%.1f MB', total_bytes / 1024::DOUBLE^2)
            WHEN total_bytes >= 1024 THEN printf('%.1f KB', total_bytes / 1024::DOUBLE)
            ELSE printf('%.1f B', total_bytes::DOUBLE) END AS size_label
FROM a
