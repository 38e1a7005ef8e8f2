-- Projects with an analysis file at hand, loose or in an expanded archive.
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
       WHERE NOT coalesce(m.is_dir, false) AND m.member_name IS NOT NULL),
hand AS (
  SELECT project_id, relative_path AS name, size_bytes, true AS packed FROM ex
  UNION ALL
  SELECT project_id, CASE WHEN coalesce(file_name, '') = '' THEN asset_url ELSE file_name END, size_bytes, false
  FROM catalog_files WHERE status = 'SUCCEEDED' AND id NOT IN (SELECT archive_file_id FROM ex)),
typed AS (
  SELECT *, CASE WHEN suffix IN ('.qdpx','.qdc','.mqda','.mx24','.mx24bac','.mx22','.mx20','.mx18','.mx12','.mx11','.mx5','.mx4','.m2k','.mqbac','.mqtc','.mqex','.mqmtr','.mex24','.mc24','.mex22','.nvp','.nvpx','.atlasproj','.hpr7','.ppj','.pprj','.qlt','.f4p','.qpd') THEN 'analysis_data'
            WHEN suffix IN ('.pdf','.doc','.docx','.txt','.rtf','.jpg','.jpeg','.png','.gif','.bmp','.tiff','.mp3','.wav','.m4a','.ogg','.flac','.mp4','.avi','.mov','.mkv','.wmv','.csv','.xlsx','.xls','.tsv','.tab','.ods','.zip') THEN 'primary_data'
            ELSE 'additional_data' END AS kind
  FROM (SELECT *, lower(coalesce(regexp_extract(name, '[^/](\.[^./]+)/*$', 1), '')) AS suffix FROM hand))
SELECT p.id AS project_id, any_value(p.title) AS title,
       count(*) FILTER (WHERE kind = 'analysis_data') AS analysis_files,
       count(*) FILTER (WHERE kind = 'primary_data') AS primary_files,
       count(*) FILTER (WHERE kind = 'additional_data') AS additional_files,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       bool_and(packed) FILTER (WHERE kind = 'analysis_data') AS only_in_archives,
       (SELECT count(*) FROM catalog_files f WHERE f.project_id = p.id AND f.status IS DISTINCT FROM 'SUCCEEDED') AS missing_files
FROM typed JOIN catalog_projects p ON p.id = typed.project_id
GROUP BY p.id HAVING analysis_files > 0
