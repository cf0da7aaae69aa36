SELECT
    chunk_id, url, section_heading,
    count(rank) AS hits,
    count(*) FILTER (rank = 1) AS first_hits,
    count(DISTINCT lower(short_description)) AS distinct_titles,
    avg(score) AS mean_score
FROM handbook_chunks
LEFT JOIN retrieve_doc_chunks USING (chunk_id)
LEFT JOIN tidy_tickets USING (record_id)
GROUP BY chunk_id, url, section_heading
