SELECT
    source_path,
    stage,
    last(reply_id ORDER BY replied_at, reply_id) AS reply_id,
    last(generated_text ORDER BY replied_at, reply_id) AS generated_text,
    count(DISTINCT reply_id) AS calls
FROM model_replies
WHERE source_path IS NOT NULL
GROUP BY source_path, stage
