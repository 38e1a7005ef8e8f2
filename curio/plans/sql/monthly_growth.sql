-- Projects and files per download month with a running project count.
WITH m AS (SELECT id, CASE WHEN regexp_matches(substr(download_date, 1, 7), '^[0-9]{4}-[0-9]{2}$') THEN substr(download_date, 1, 7) END AS month FROM catalog_projects),
c AS (SELECT project_id, count(*) AS nf FROM catalog_files GROUP BY project_id),
g AS (SELECT month, count(*) AS projects, coalesce(sum(nf), 0)::BIGINT AS files FROM m LEFT JOIN c ON c.project_id = m.id GROUP BY month)
SELECT month, projects, files,
       CASE WHEN month IS NOT NULL THEN sum(projects) OVER (PARTITION BY month IS NULL ORDER BY month ROWS UNBOUNDED PRECEDING) END::BIGINT AS cumulative_projects
FROM g
