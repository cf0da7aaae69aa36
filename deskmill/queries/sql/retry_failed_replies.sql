SELECT
    record_id,
    coalesce(attempt, 4)::INT AS rounds,
    attempt IS NOT NULL AS settled,
    reply_id, quality_score, quality_keep
FROM ticket_records
LEFT JOIN (
    SELECT DISTINCT ON (source_path) * FROM gate_calls WHERE found AND attempt <= 4 ORDER BY attempt
) USING (source_path)
