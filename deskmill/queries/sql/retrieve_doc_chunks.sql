SELECT
    record_id,
    (row_number() OVER (PARTITION BY record_id ORDER BY score DESC, chunk_id))::INT AS rank,
    chunk_id,
    score
FROM (
    SELECT
        record_id,
        chunk_id,
        round(list_dot_product(title.embedding::DOUBLE[], chunk.embedding::DOUBLE[]), 6) AS score
    FROM embed_ticket_titles AS title
    JOIN handbook_chunks AS chunk ON len(title.embedding) = len(chunk.embedding)
)
QUALIFY rank <= 3
