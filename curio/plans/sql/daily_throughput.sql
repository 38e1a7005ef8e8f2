-- Attempts, successes and bytes of successes per UTC day of attempt start; rows equal but for attempt_id count once.
WITH a AS (
  SELECT DISTINCT file_id, project_id, asset_url, local_path, attempt, started_at, recorded_at, http_status,
         content_type, size_bytes, checksum_sha256, error_message
  FROM fetch_outcomes
), s AS (
  SELECT CAST(started_at AS DATE) AS day,
         coalesce(http_status = 200 AND NOT contains(coalesce(content_type, ''), 'text/html') AND checksum_sha256 IS NOT NULL, false) AS ok,
         size_bytes
  FROM a
)
SELECT day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
       coalesce(sum(CASE WHEN ok THEN coalesce(size_bytes, 0) ELSE 0 END), 0) AS bytes
FROM s GROUP BY day
