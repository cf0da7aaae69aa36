SELECT
    record_id,
    coalesce(string_agg('[' || heading || E']\n' || left(text, 1000), E'\n\n---\n\n' ORDER BY rank), '') AS docs_context,
    coalesce(list(heading ORDER BY rank) FILTER (rank IS NOT NULL), []) AS docs_chunks
FROM ticket_records
LEFT JOIN retrieve_doc_chunks USING (record_id)
LEFT JOIN (SELECT *, page_title || ' — ' || section_heading AS heading FROM handbook_chunks) USING (chunk_id)
GROUP BY record_id
