SELECT
    record_id,
    sys_id,
    source_path,
    status,
    CASE WHEN is_early THEN 3 ELSE 2 END AS runs,
    CASE WHEN status = 'pending_qa' THEN quality_score END AS quality_score
FROM request_statuses
QUALIFY row_number() OVER (PARTITION BY sys_id ORDER BY loaded_at DESC, record_id DESC) = 1 AND status ^@ 'pending'
