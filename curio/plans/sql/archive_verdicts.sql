-- Per archive: member count and the first reason it is unsafe, if any.
WITH a AS (SELECT archive_file_id, count(member_name) AS members,
                  bool_or(member_name IS NULL) AS inv,
                  bool_or(coalesce(starts_with(member_name, '/') OR regexp_matches(member_name, '(^|/)\.\.(/|$)'), false)) AS unsafe,
                  bool_or(coalesce(declared_size > 524288000, false)) AS large
           FROM archive_members GROUP BY archive_file_id)
SELECT archive_file_id, members, NOT (inv OR unsafe OR large) AS safe,
       CASE WHEN inv THEN 'invalid' WHEN unsafe THEN 'unsafe_path' WHEN large THEN 'too_large' END AS reason
FROM a
