-- Every entry of both threads, with its cleaned text, which is null for noise.
SELECT
    record_id, thread, age,
    lower(trim(coalesce(entry.created_by, ''), $space)) AS author,
    coalesce(entry.text, '') AS raw,
    regexp_replace(
        trim(raw, $space),
        replace('\[code\]~*<pre><code>~*(.*?)~*</code></pre>~*\[/code\]', '~', '[' || $space || ']'),
        E'\n' || '\1' || E'\n',
        'gis'
    ) AS unwrapped,
    regexp_replace(
        unwrapped, replace('(?m)reply from:[^\n]*\n?|__+~*\nFrom:|^From:~*\n', '~', '[' || $space || ']'), '', 'gi'
    ) AS without_headers,
    CASE WHEN author <> 'system' AND NOT contains(lower(raw), 'incident automatically closed')
        THEN trim(regexp_replace(without_headers, '\n{3,}', E'\n\n', 'g'), $space)
    END AS cleaned
FROM (
    SELECT record_id, thread, unnest(entries) AS entry, generate_subscripts(entries, 1) AS age
    FROM (
        SELECT
            record_id,
            unnest(['customer_facing_comments', 'internal_work_notes']) AS thread,
            unnest([discussions.customer_facing_comments, discussions.internal_work_notes]) AS entries
        FROM ticket_records
    )
)
WHERE entry IS NOT NULL
