SELECT
    record_id,
    max_chars,
    CASE
        WHEN NOT truncated THEN description
        WHEN len(late_endings) > 0 THEN rtrim(left(head, late_endings[1] + 1), $space)
        ELSE rtrim(head, $space) || '...'
    END AS text,
    truncated
FROM (
    SELECT
        record_id, max_chars, description,
        length(description) > max_chars AS truncated,
        left(description, max_chars) AS head,
        list_filter(
            list_transform(
                ['. ', E'.\n', '! ', E'?\n', '? ', E'\n'],
                lambda ending: length(head) - length(string_split(head, ending)[-1]) - length(ending)
            ),
            lambda place: place > 0.7::DOUBLE * max_chars
        ) AS late_endings
    FROM (SELECT record_id, description, unnest([180, 600, 1800]) AS max_chars FROM tidy_tickets)
)
