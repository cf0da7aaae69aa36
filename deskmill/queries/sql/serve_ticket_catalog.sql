SELECT run, request_kind, request_id, shard, line_no, list_index, incident_number, short_description
FROM (
    SELECT 'search' AS request_kind, search_id AS request_id, shard, line_no FROM search_tickets
    UNION ALL
    SELECT 'lookup', lookup_id, shard, line_no FROM lookup_matches
)
JOIN (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY shard, line_no) - 1 AS list_index
    FROM (SELECT *, unnest(CASE WHEN ends_with(shard, '.jsonl') THEN [1, 2] ELSE [2] END) AS run FROM search_index)
) USING (shard, line_no)
QUALIFY request_kind = 'search'
    OR row_number() OVER (PARTITION BY run, request_kind, request_id ORDER BY list_index) = 1
