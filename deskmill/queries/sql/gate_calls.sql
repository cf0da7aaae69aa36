-- The scored gate calls, numbered per ticket in the order in which they were made.
SELECT
    reply_id, source_path, replied_at, found, quality_score, quality_keep,
    row_number() OVER (PARTITION BY source_path ORDER BY replied_at, reply_id) AS attempt
FROM reply_objects
JOIN score_gate_replies USING (reply_id)
WHERE stage = 'gate'
