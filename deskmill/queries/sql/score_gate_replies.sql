SELECT
    reply_id,
    trunc(least(100, greatest(0, coalesce(CASE WHEN cut_off THEN salvaged ELSE stated END, 0))))::INT AS quality_score,
    quality_score >= 70 AS quality_keep,
    CASE
        WHEN cut_off THEN 'invalid_json_truncated'
        WHEN NOT found THEN 'invalid_json_from_llm'
        WHEN map_contains(members, 'score') AND stated IS NULL THEN 'invalid_score'
        ELSE coalesce(nullif(trim(members['reason'] ->> '$', $space), ''), 'score_' || quality_score)
    END AS quality_reason,
    raw AS quality_raw
FROM (
    SELECT
        *,
        NOT found AND raw ^@ '{' AS cut_off,
        try_cast(regexp_extract(raw, '(?i)"score"\s*:\s*([0-9]+)', 1) AS DOUBLE) AS salvaged,
        try_cast(
            CASE json_type(members['score'])
                WHEN 'BOOLEAN' THEN (members['score']::BOOLEAN)::INT::VARCHAR
                WHEN 'VARCHAR' THEN regexp_extract(trim(members['score'] ->> '$', $space), '^[+-]?[0-9]*\.?[0-9]*$')
                ELSE members['score'] ->> '$'
            END AS DOUBLE
        ) AS stated
    FROM reply_objects
    WHERE stage IN ('gate', 'gate_trial')
)
