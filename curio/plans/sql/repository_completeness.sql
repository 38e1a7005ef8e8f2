-- Per repository: projects by download completeness.
WITH c AS (SELECT project_id, count(*) AS total,
                  count(*) FILTER (WHERE status = 'SUCCEEDED') AS succ,
                  count(*) FILTER (WHERE status IN ('FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')) AS skipped,
                  count(*) FILTER (WHERE status = 'FAILED_SERVER_UNRESPONSIVE' AND error_message IS NULL) AS ns
           FROM catalog_files GROUP BY project_id),
p AS (SELECT p.repository_url, coalesce(total, 0) AS total, coalesce(succ, 0) AS succ, coalesce(skipped, 0) AS skipped, coalesce(ns, 0) AS ns
      FROM catalog_projects p LEFT JOIN c ON c.project_id = p.id)
SELECT repository_url,
       count(*) FILTER (WHERE total = 0) AS empty,
       count(*) FILTER (WHERE total > 0 AND succ = total) AS complete,
       count(*) FILTER (WHERE succ > 0 AND succ < total) AS partial,
       count(*) FILTER (WHERE total > 0 AND succ = 0 AND skipped = total) AS all_skipped,
       count(*) FILTER (WHERE total > 0 AND succ = 0 AND ns = total) AS not_started,
       count(*) AS projects, sum(succ) AS succeeded_files, sum(total) AS total_files
FROM p GROUP BY repository_url
