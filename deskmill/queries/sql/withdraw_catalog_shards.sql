SELECT request_kind, request_id, shard, line_no, list_index, incident_number, short_description
FROM (
    SELECT 'search' AS request_kind, search_id AS request_id, shard, line_no FROM search_tickets
    UNION ALL
    SELECT 'lookup', lookup_id, shard, line_no FROM lookup_matches
)
JOIN (
    SELECT *, row_number() OVER (ORDER BY shard, line_no) - 1 AS list_index
    FROM search_index
    WHERE ends_with(shard, '.jsonl.gz')
) USING (shard, line_no)
QUALIFY request_kind = 'search' OR row_number() OVER (PARTITION BY request_kind, request_id ORDER BY list_index) = 1
