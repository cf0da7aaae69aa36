SELECT
    rule_set,
    field_name,
    count(*) FILTER (list_contains(reasons, field_name)) AS failed,
    count(*) FILTER (reasons = [field_name]) AS failed_alone
FROM field_rules
LEFT JOIN rule_verdicts USING (rule_set)
GROUP BY rule_set, field_name
