SELECT
    reply_id,
    found AS qa_parse_ok,
    trim(coalesce(members['question'] ->> '$', ''), $space) AS qa_question,
    trim(coalesce(members['answer'] ->> '$', ''), $space) AS qa_answer,
    trim(coalesce(members['summary'] ->> '$', ''), $space) AS qa_summary,
    list_filter(
        list_transform(coalesce(members['tags'] ->> '$[*]', []), lambda tag: trim(tag, $space)), lambda tag: tag <> ''
    ) AS qa_tags,
    raw AS qa_raw
FROM reply_objects
WHERE stage = 'qa'
