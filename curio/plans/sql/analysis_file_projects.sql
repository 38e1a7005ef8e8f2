-- Projects having an analysis-data file, with their file counts.
WITH f AS (SELECT project_id, asset_url, lower(coalesce(regexp_extract(CASE WHEN coalesce(file_name,'') = '' THEN asset_url ELSE file_name END, '[^/](\.[^./]+)/*$', 1), '')) AS suffix FROM catalog_files),
p AS (SELECT project_id, count(*) AS n_files,
             count(*) FILTER (WHERE coalesce(asset_url, '') = '') AS n_empty_url,
             count(*) FILTER (WHERE suffix IN ('.fits','.fts','.fit','.hdf5','.h5','.hdf','.nc','.nc4','.cdf','.nex','.nxs','.pdb','.mol','.mol2','.sdf','.cif','.mmcif','.xyz','.cube','.fasta','.fa','.fq','.fastq','.bam','.sam','.cram','.vcf','.bcf','.bed','.gff','.gtf','.nwk','.newick','.shp','.shx','.dbf','.gpkg','.geojson','.kml','.kmz','.las','.laz','.dem','.stl','.vtk','.vtu','.vtp','.msh','.inp','.npy','.npz','.mat','.parquet','.feather','.arrow','.pkl','.pickle','.dill','.nd2','.czi','.svs','.dm3','.dm4','.mzml','.mzxml','.spc','.rodhypix','.pae','.dssp','.swc','.glb','.conllu')) AS n_blocked,
             count(*) FILTER (WHERE suffix IN ('.qdpx','.qdc','.mqda','.mx24','.mx24bac','.mx22','.mx20','.mx18','.mx12','.mx11','.mx5','.mx4','.m2k','.mqbac','.mqtc','.mqex','.mqmtr','.mex24','.mc24','.mex22','.nvp','.nvpx','.atlasproj','.hpr7','.ppj','.pprj','.qlt','.f4p','.qpd')) AS n_analysis,
             count(*) FILTER (WHERE suffix IN ('.pdf','.doc','.docx','.txt','.rtf','.jpg','.jpeg','.png','.gif','.bmp','.tiff','.mp3','.wav','.m4a','.ogg','.flac','.mp4','.avi','.mov','.mkv','.wmv','.csv','.xlsx','.xls','.tsv','.tab','.ods','.zip')) AS n_primary
      FROM f GROUP BY project_id),
j AS (SELECT c.id, c.title, coalesce(n_files, 0) AS n_files, coalesce(n_empty_url, 0) AS n_empty_url,
             coalesce(n_blocked, 0) AS n_blocked, coalesce(n_analysis, 0) AS n_analysis,
             coalesce(n_primary, 0) AS n_primary
      FROM catalog_projects c LEFT JOIN p ON p.project_id = c.id)
SELECT id AS project_id, n_files AS file_count FROM j WHERE n_analysis > 0
