-- Runs from parseable manifests, newest first.
SELECT json_extract_string(body, '$.run_id') AS run_id, json_extract_string(body, '$.pipeline_id') AS pipeline_id,
       try_cast(json_extract_string(body, '$.started_at') AS TIMESTAMPTZ) AS started_at,
       try_cast(json_extract_string(body, '$.ended_at') AS TIMESTAMPTZ) AS ended_at,
       json_extract_string(body, '$.config_hash') AS config_hash,
       coalesce(json_array_length(body, '$.failures'), 0)::INT AS failures
FROM run_manifests
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.run_id') IS NOT NULL
