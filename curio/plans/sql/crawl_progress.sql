-- Resume page, records, open failed pages and completion per pipeline and query.
WITH ev AS (SELECT pipeline_id, query_label, page, records, kind, logged_at, min(event_seq) AS event_seq FROM crawl_log GROUP BY ALL),
r AS (SELECT pipeline_id, query_label, coalesce(max(event_seq) FILTER (WHERE kind = 'reset'), -1) AS rs FROM ev GROUP BY ALL),
c AS (SELECT ev.* FROM ev JOIN r USING (pipeline_id, query_label) WHERE event_seq > rs),
q AS (SELECT pipeline_id, query_label,
             arg_max(page, event_seq) FILTER (WHERE kind IN ('ok', 'retry_ok')) AS gp,
             sum(coalesce(records, 0)) FILTER (WHERE kind = 'ok') AS rec,
             arg_max(kind, event_seq) AS last_kind FROM c GROUP BY ALL),
pg AS (SELECT pipeline_id, query_label, page, max(event_seq) FILTER (WHERE kind = 'failed') AS f,
              max(event_seq) FILTER (WHERE kind = 'retry_ok') AS rt FROM c GROUP BY ALL),
o AS (SELECT pipeline_id, query_label, list(DISTINCT page ORDER BY page) AS open FROM pg WHERE f IS NOT NULL AND (rt IS NULL OR rt < f) GROUP BY ALL),
k AS (SELECT DISTINCT pipeline_id, query_label FROM ev)
SELECT k.pipeline_id, k.query_label, coalesce(q.gp + 1, 0)::INT AS resume_page, coalesce(q.rec, 0)::BIGINT AS records,
       coalesce(o.open, []::INT[]) AS open_failed_pages,
       coalesce(q.last_kind = 'end', false) AND len(coalesce(o.open, []::INT[])) = 0 AS complete
FROM k LEFT JOIN q USING (pipeline_id, query_label) LEFT JOIN o USING (pipeline_id, query_label)
