-- Each record's score, and what its Q&A reply is worth whether or not the gate keeps it.
SELECT
    record_id, quality_score, quality_keep,
    CASE
        WHEN reply_id IS NULL THEN 'qa_missing'
        WHEN NOT qa_parse_ok THEN 'qa_unparsed'
        WHEN '' IN (qa_question, qa_answer) THEN 'qa_blank'
        ELSE 'accepted'
    END AS fate
FROM gate_tickets
JOIN replay_model_replies USING (record_id)
LEFT JOIN parse_qa_replies USING (reply_id)
WHERE stage = 'qa'
