SELECT
    lower(sys_created_by) AS requester,
    count(*) AS records,
    count(*) FILTER (kept AND quality_keep) AS both_keep,
    count(*) FILTER (kept AND NOT quality_keep) AS only_rules,
    count(*) FILTER (NOT kept AND quality_keep) AS only_gate,
    count(*) FILTER (NOT kept AND NOT quality_keep) AS neither,
    avg(quality_score) AS mean_score
FROM tidy_tickets
JOIN rule_rejection_reasons USING (record_id)
JOIN gate_tickets USING (record_id)
GROUP BY requester
