SELECT
    make_timestamp(epoch_us(replied_at))::DATE AS reply_date,
    stage,
    coalesce(finish_reason, 'unknown') AS finish_reason,
    count(*) AS replies,
    count(*) FILTER (NOT found) AS unparsed,
    coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
    coalesce(sum(completion_tokens) FILTER (NOT found), 0)::BIGINT AS wasted_tokens,
    max(completion_tokens) AS longest_tokens
FROM reply_objects
GROUP BY 1, 2, 3
