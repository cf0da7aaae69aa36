SELECT
    run,
    sys_id,
    CASE WHEN run = 1 THEN early.record_id ELSE newest.record_id END AS record_id,
    CASE
        WHEN run = 1 THEN early.status
        WHEN run = 2 AND NOT newest.is_early THEN 'pending_gate'
        ELSE newest.status
    END AS status,
    CASE WHEN decided.status = 'accepted' THEN decided.source_path END AS published_path,
    CASE WHEN decided.status = 'accepted' THEN decided.question END AS published_question
FROM (
    SELECT *, CASE WHEN run = 3 AND NOT newest.status ^@ 'pending' THEN newest ELSE early END AS decided
    FROM (
        SELECT
            unnest([1, 2, 3]) AS run,
            sys_id,
            last(request ORDER BY loaded_at, record_id) FILTER (is_early) AS early,
            last(request ORDER BY loaded_at, record_id) AS newest
        FROM request_statuses AS request
        GROUP BY sys_id
    )
)
WHERE run > 1 OR early IS NOT NULL
