-- Upload-date ranges halved until each holds at most 9500 projects.
WITH RECURSIVE d AS (
  SELECT try_strptime(substr(upload_date, 1, 10), '%Y-%m-%d')::DATE AS day FROM catalog_projects),
daily AS (SELECT day, count(*) AS n FROM d WHERE day BETWEEN DATE '2010-01-01' AND DATE '2026-12-31' GROUP BY day),
t(s, e) AS (
  SELECT DATE '2010-01-01', DATE '2026-12-31'
  UNION ALL
  SELECT x.s, x.e FROM t,
    LATERAL (SELECT (SELECT coalesce(sum(n), 0) FROM daily WHERE day BETWEEN t.s AND t.e) AS c) cc,
    LATERAL (SELECT t.s AS s, t.s + ((t.e - t.s) // 2)::INT AS e UNION ALL SELECT t.s + ((t.e - t.s) // 2)::INT + 1, t.e) x
  WHERE cc.c > 9500 AND t.s < t.e)
SELECT s AS slice_start, e AS slice_end, n FROM (
  SELECT s, e, (SELECT coalesce(sum(n), 0) FROM daily WHERE day BETWEEN t.s AND t.e)::BIGINT AS n FROM t) z
WHERE n > 0 AND (n <= 9500 OR s = e)
