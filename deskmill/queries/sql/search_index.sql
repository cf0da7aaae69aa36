SELECT
    *,
    lower(regexp_replace(
        replace(list_aggr(list_filter([*COLUMNS(* EXCLUDE (shard, line_no))], lambda v: v <> ''), 'string_agg', ' '),
            'İ', 'i' || chr(775)),
        '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
    )).concat('') AS search_blob
FROM (
    SELECT shard, line_no, trim(coalesce(COLUMNS(* EXCLUDE (shard, line_no)), ''), $space)
    FROM (
        SELECT
            shard,
            line_no,
            coalesce(
                filled['incident_number'], filled['incident_fields.number'], filled['metadata.incident_number'],
                filled['number']
            ) AS incident_number,
            coalesce(filled['sys_id'], filled['incident_fields.sys_id'], filled['metadata.sys_id']) AS sys_id,
            coalesce(filled['state'], filled['incident_fields.state']) AS state,
            coalesce(filled['category'], filled['incident_fields.category']) AS category,
            coalesce(filled['subcategory'], filled['incident_fields.subcategory']) AS subcategory,
            coalesce(filled['u_resource'], filled['incident_fields.u_resource']) AS u_resource,
            coalesce(filled['short_description'], filled['incident_fields.short_description']) AS short_description,
            coalesce(filled['close_code'], filled['incident_fields.close_code']) AS close_code,
            filled['source_path'] AS source_path,
            CASE
                WHEN json_type(rejection_reasons) = 'ARRAY' THEN array_to_string(
                    list_transform(rejection_reasons ->> '$[*]', lambda reason: nullif(trim(reason, $space), '')), ','
                )
                ELSE filled['rejection_reasons']
            END AS reasons
        FROM shard_records
    )
)
