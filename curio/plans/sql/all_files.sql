-- Every catalogue file as stored.
SELECT * FROM catalog_files
