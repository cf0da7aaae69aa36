SELECT
    record_id,
    known_words::INT AS known_words,
    CASE WHEN list_dot_product(total, total) > 0
        THEN list_transform(total, lambda value: (value / sqrt(list_dot_product(total, total)))::FLOAT)
    END AS embedding
FROM (
    SELECT
        record_id,
        count(weights) AS known_words,
        list_reduce(
            list(weights::DOUBLE[]) FILTER (weights IS NOT NULL),
            lambda so_far, next: list_transform(so_far, lambda value, axis: value + next[axis])
        ) AS total
    FROM (
        SELECT
            record_id,
            unnest(list_append(regexp_extract_all(lower(replace(short_description, 'İ', 'i ')), '[a-z0-9]+'), NULL))
                AS word
        FROM tidy_tickets
    )
    LEFT JOIN word_vectors USING (word)
    GROUP BY record_id
)
