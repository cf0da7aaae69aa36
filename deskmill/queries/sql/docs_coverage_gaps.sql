SELECT
    lower(category) AS category,
    lower(subcategory) AS subcategory,
    count(*) AS records,
    count(*) FILTER (score IS NULL) AS unsearched,
    count(*) FILTER (score < 0.6) AS weak,
    avg(score) AS mean_best_score
FROM tidy_tickets
JOIN gate_tickets USING (record_id)
LEFT JOIN (SELECT * FROM retrieve_doc_chunks WHERE rank = 1) USING (record_id)
WHERE quality_keep
GROUP BY 1, 2
