-- Where each record of a known ticket would stand if a missing or null reply queued it, and its redacted question.
SELECT
    record_id,
    sys_id,
    gate_tickets.source_path,
    loaded_at,
    loaded_at < TIMESTAMPTZ '2026-01-15 00:00:00+00' AS is_early,
    quality_score,
    CASE
        WHEN gate.generated_text IS NULL THEN 'pending_gate'
        WHEN NOT quality_keep THEN 'gate_rejected'
        WHEN qa.generated_text IS NULL THEN 'pending_qa'
        WHEN '' IN (qa_question, qa_answer) THEN 'qa_failed'
        ELSE 'accepted'
    END AS status,
    regexp_replace(qa_question, '[\pL\pN_][\pL\pN_.+-]*@[\pL\pN_.-]+\.[a-zA-Z]{2,}\b', '[EMAIL]', 'g') AS no_mail,
    regexp_replace(no_mail, '(/global/homes|/pscratch)/[a-z]/[\pL\pN_]+', '\1/[USER]', 'g') AS no_folders,
    regexp_replace(
        no_folders,
        '(^|[^\pL\pN_])[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?,\s+[A-Z][a-z]+(?:[- ][A-Z][a-z]+)?(?:\s+\(\w+\))?([\s,.]|$)',
        '\1[NAME]\2',
        'g'
    ) AS question
FROM tidy_tickets
JOIN gate_tickets USING (record_id)
JOIN (SELECT record_id, generated_text FROM replay_model_replies WHERE stage = 'gate') AS gate USING (record_id)
JOIN (SELECT record_id, reply_id, generated_text FROM replay_model_replies WHERE stage = 'qa') AS qa USING (record_id)
LEFT JOIN parse_qa_replies USING (reply_id)
WHERE sys_id <> ''
