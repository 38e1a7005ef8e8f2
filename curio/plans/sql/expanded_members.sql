-- Member files of safe, succeeded archives, with a shared top folder stripped.
WITH v AS (SELECT archive_file_id FROM archive_members GROUP BY archive_file_id
              HAVING NOT bool_or(member_name IS NULL) AND NOT bool_or(coalesce(starts_with(member_name, '/') OR regexp_matches(member_name, '(^|/)\.\.(/|$)'), false))
                 AND NOT bool_or(coalesce(declared_size > 524288000, false))),
ar AS (SELECT v.archive_file_id, f.file_name AS archive_name, f.project_id FROM v JOIN catalog_files f ON f.id = v.archive_file_id AND f.status = 'SUCCEEDED'),
tops AS (SELECT archive_file_id, count(DISTINCT regexp_extract(member_name, '^([^/]+)/', 1)) FILTER (WHERE regexp_matches(member_name, '^[^/]+/.')) AS ntop
         FROM archive_members GROUP BY archive_file_id),
ex AS (SELECT m.member_id, m.archive_file_id, ar.project_id,
              CASE WHEN t.ntop = 1 AND regexp_matches(m.member_name, '^[^/]+/.') THEN regexp_replace(m.member_name, '^[^/]+/', '') ELSE m.member_name END AS relative_path,
              ar.archive_name AS asset_url, m.declared_size AS size_bytes, 'SUCCEEDED' AS status
       FROM archive_members m JOIN ar USING (archive_file_id) JOIN tops t USING (archive_file_id)
       WHERE NOT coalesce(m.is_dir, false) AND m.member_name IS NOT NULL)
SELECT member_id, archive_file_id, relative_path, asset_url, size_bytes, status FROM ex
