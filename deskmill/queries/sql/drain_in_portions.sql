SELECT
    portion,
    sys_id,
    record_id,
    CASE WHEN was_asked THEN status ELSE 'pending_gate' END AS status,
    CASE WHEN was_asked AND status = 'accepted' THEN source_path END AS published_path,
    CASE WHEN was_asked AND status = 'accepted' THEN question END AS published_question
FROM (
    SELECT *, place <= portion * ceil(queued / 3) AS was_asked
    FROM (
        SELECT *, unnest([1, 2, 3]) AS portion
        FROM (
            SELECT *, row_number() OVER (ORDER BY loaded_at, record_id) AS place, count(*) OVER () AS queued
            FROM (
                FROM request_statuses
                QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY loaded_at DESC, record_id DESC) = 1
            )
        )
    )
)
