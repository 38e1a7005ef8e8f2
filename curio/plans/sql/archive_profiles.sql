-- Member files per archive by class, with declared bytes.
WITH m AS (SELECT archive_file_id, declared_size,
                  (NOT coalesce(is_dir, false) AND member_name IS NOT NULL) AS f,
                  lower(coalesce(regexp_extract(member_name, '[^/](\.[^./]+)/*$', 1), '')) AS suffix
           FROM archive_members),
c AS (SELECT *, CASE WHEN suffix IN ('.qdpx','.qdc','.mqda','.mx24','.mx24bac','.mx22','.mx20','.mx18','.mx12','.mx11','.mx5','.mx4','.m2k','.mqbac','.mqtc','.mqex','.mqmtr','.mex24','.mc24','.mex22','.nvp','.nvpx','.atlasproj','.hpr7','.ppj','.pprj','.qlt','.f4p','.qpd') THEN 'analysis_data' WHEN suffix IN ('.pdf','.doc','.docx','.txt','.rtf','.jpg','.jpeg','.png','.gif','.bmp','.tiff','.mp3','.wav','.m4a','.ogg','.flac','.mp4','.avi','.mov','.mkv','.wmv','.csv','.xlsx','.xls','.tsv','.tab','.ods','.zip') THEN 'primary_data' ELSE 'additional_data' END AS cls FROM m),
a AS (SELECT archive_file_id, count(*) FILTER (WHERE f) AS members,
             count(*) FILTER (WHERE f AND cls = 'analysis_data') AS analysis,
             count(*) FILTER (WHERE f AND cls = 'primary_data') AS "primary",
             count(*) FILTER (WHERE f AND cls = 'additional_data') AS additional,
             coalesce(sum(declared_size) FILTER (WHERE f), 0)::BIGINT AS declared_bytes
      FROM c GROUP BY archive_file_id)
SELECT a.*, f.project_id, a.analysis > 0 AS has_analysis FROM a LEFT JOIN catalog_files f ON f.id = a.archive_file_id
