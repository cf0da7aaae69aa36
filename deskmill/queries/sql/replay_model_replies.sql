SELECT record_id, stage, coalesce(calls, 0) AS calls, reply_id, generated_text
FROM (SELECT record_id, source_path, unnest(['gate', 'qa']) AS stage FROM ticket_records)
LEFT JOIN stream_latest_replies USING (source_path, stage)
