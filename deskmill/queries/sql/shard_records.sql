-- Each line that is one JSON object, with the members of that object and of its two blocks of fields, as text.
-- A member is named like 'metadata.sys_id', and of repeated keys the last counts.
SELECT
    shard,
    line_no,
    list_transform(
        list_zip(json_keys(object), json_extract(object, '$.*')), lambda member: {'key': member[1], 'json': member[2]}
    ) AS members,
    list_filter(members, lambda member: member.key = 'rejection_reasons')[-1].json AS rejection_reasons,
    members || flatten(list_transform(
        list_transform(['incident_fields', 'metadata'], lambda name: list_filter(members, lambda m: m.key = name)[-1]),
        lambda block: list_transform(
            list_zip(json_keys(block.json), json_extract(block.json, '$.*')),
            lambda member: {'key': block.key || '.' || member[1], 'json': member[2]}
        )
    )) AS nested,
    map_from_entries(list_transform(
        list_distinct(list_transform(nested, lambda member: member.key)),
        lambda name: (name, nullif(list_filter(nested, lambda member: member.key = name)[-1].json ->> '$', ''))
    )) AS filled
FROM (
    SELECT
        shard,
        line_no,
        trim(line, $space) AS text,
        CASE WHEN text ^@ '{' AND json_valid(text) AND NOT regexp_matches(text, $lax_json) THEN text END AS object
    FROM shard_lines
    WHERE regexp_matches(shard, '\.jsonl(\.gz)?$')
)
WHERE object IS NOT NULL
