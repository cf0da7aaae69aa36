SELECT
    rule_set,
    lower(category) AS category,
    count(*) AS records,
    count(*) FILTER (len(reasons) = 0) AS kept,
    count(*) FILTER (len(reasons) = 0 AND NOT standard.kept) AS gained,
    count(*) FILTER (len(reasons) > 0 AND standard.kept) AS lost
FROM rule_verdicts
JOIN rule_rejection_reasons AS standard USING (record_id)
JOIN tidy_tickets USING (record_id)
GROUP BY 1, 2
