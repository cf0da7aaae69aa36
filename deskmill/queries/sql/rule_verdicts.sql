-- The fields in which each ticket fails each rule set.
SELECT
    rule_set,
    record_id,
    coalesce(
        list(field_name ORDER BY place) FILTER (
            ((len(allowed) > 0 OR field_name = 'state') AND NOT list_contains(allowed, lower(value)))
            OR list_contains(denied, lower(value))
            OR (value <> '' AND len(list_filter(patterns, lambda pattern: regexp_matches(value, pattern, 'i'))) > 0)
            OR value < minimum
        ),
        []
    ) AS reasons
FROM (UNPIVOT (SELECT * EXCLUDE (loaded_at, discussions) FROM tidy_tickets)
    ON COLUMNS(* EXCLUDE (record_id)) INTO NAME field_name VALUE value)
JOIN field_rules USING (field_name)
GROUP BY rule_set, record_id
