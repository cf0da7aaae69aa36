SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag))::INT AS rank,
    tag,
    count(*) AS qa_rows,
    count(*) / max(category_rows) AS share
FROM (
    SELECT category, category_rows, unnest(tags) AS tag
    FROM (
        SELECT
            lower(ticket.category) AS category,
            count(*) OVER (PARTITION BY lower(ticket.category)) AS category_rows,
            list_distinct(list_transform(qa_tags, lambda tag: lower(tag))) AS tags
        FROM record_fates
        JOIN tidy_tickets AS ticket USING (record_id)
        JOIN replay_model_replies USING (record_id)
        JOIN parse_qa_replies USING (reply_id)
        WHERE quality_keep AND fate = 'accepted'
    )
)
GROUP BY category, tag
QUALIFY rank <= 10
