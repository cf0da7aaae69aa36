SELECT
    record_id,
    trim(source_path, $space) AS source_path,
    coalesce(quality_score, 0) AS quality_score,
    coalesce(quality_keep, false) AS quality_keep,
    coalesce(quality_reason, 'invalid_json_from_llm') AS quality_reason,
    coalesce(quality_raw, '') AS quality_raw
FROM ticket_records
JOIN replay_model_replies USING (record_id)
LEFT JOIN score_gate_replies USING (reply_id)
WHERE stage = 'gate'
