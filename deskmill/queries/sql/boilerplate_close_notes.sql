SELECT
    record_id,
    CASE
        WHEN close_notes = '' THEN 'empty'
        WHEN regexp_replace(lower(close_notes), '\.$', '') IN (
            'question answered', 'questions answered', 'resolved with no close notes', 'closed by user',
            'closed by requester', 'user resolved', 'no information provided', 'no additional information provided'
        )
            OR lower(close_notes) ^@ 'resolved by user with comment:'
            OR lower(close_notes) ^@ 'resolved by requester with comment:'
            THEN 'boilerplate'
        ELSE 'useful'
    END AS notes_kind
FROM tidy_tickets
