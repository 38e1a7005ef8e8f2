-- Suffix and asset class of every catalogue file.
WITH s AS (SELECT id, lower(coalesce(regexp_extract(CASE WHEN coalesce(file_name,'') = '' THEN asset_url ELSE file_name END, '[^/](\.[^./]+)/*$', 1), '')) AS suffix FROM catalog_files)
SELECT id AS file_id, suffix,
       CASE WHEN suffix IN ('.qdpx','.qdc','.mqda','.mx24','.mx24bac','.mx22','.mx20','.mx18','.mx12','.mx11','.mx5','.mx4','.m2k','.mqbac','.mqtc','.mqex','.mqmtr','.mex24','.mc24','.mex22','.nvp','.nvpx','.atlasproj','.hpr7','.ppj','.pprj','.qlt','.f4p','.qpd') THEN 'analysis_data'
            WHEN suffix IN ('.pdf','.doc','.docx','.txt','.rtf','.jpg','.jpeg','.png','.gif','.bmp','.tiff','.mp3','.wav','.m4a','.ogg','.flac','.mp4','.avi','.mov','.mkv','.wmv','.csv','.xlsx','.xls','.tsv','.tab','.ods','.zip') THEN 'primary_data'
            ELSE 'additional_data' END AS asset_type
FROM s
