-- Each call once, with the members of the JSON object in its reply; of repeated keys the last counts.
SELECT
    * EXCLUDE (object),
    object IS NOT NULL AS found,
    list_sort(list_distinct(json_keys(object))) AS object_keys,
    map(
        object_keys,
        list_transform(
            object_keys, lambda key: json_extract(object, '$.*')[-list_position(list_reverse(json_keys(object)), key)]
        )
    ) AS members
FROM (
    SELECT
        *,
        trim(coalesce(generated_text, ''), $space) AS raw,
        trim(replace(replace(replace(raw, '```json', ''), '```JSON', ''), '```', ''), $space) AS bare,
        string_split(regexp_extract(bare, '(?s)\{.*'), '}') AS pieces,
        CASE WHEN bare ^@ '{' OR NOT json_valid(bare) THEN
            list_filter(
                list_transform(range(1, len(pieces)), lambda taken: array_to_string(pieces[:taken], '}') || '}'),
                lambda candidate: json_valid(candidate) AND NOT regexp_matches(candidate, $lax_json)
            )[1]
        END AS object
    FROM (SELECT DISTINCT * FROM model_replies)
)
