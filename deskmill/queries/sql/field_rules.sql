-- Every rule set's values for each of the fields that rules can test.
SELECT
    rule_set, field_name, place,
    CASE WHEN field_name = 'state' AND count(kind) = 0 THEN ['closed', 'resolved']
        ELSE coalesce(list(lower(value)) FILTER (kind = 'allow' AND value <> ''), [])
    END AS allowed,
    coalesce(list(lower(value)) FILTER (kind = 'deny' AND value <> ''), []) AS denied,
    coalesce(list(DISTINCT value) FILTER (kind = 'pattern' AND value <> ''), []) AS patterns,
    coalesce(max(value) FILTER (kind = 'min'), '') AS minimum
FROM (
    SELECT DISTINCT
        rule_set,
        unnest(range(8)) AS place,
        unnest([
            'opened_at', 'state', 'close_code', 'contact_type', 'short_description', 'category', 'u_resource',
            'assignment_group'
        ]) AS field_name
    FROM filter_rules
)
LEFT JOIN (SELECT *, trim(rule_value, $space) AS value FROM filter_rules) USING (rule_set, field_name)
GROUP BY rule_set, field_name, place
