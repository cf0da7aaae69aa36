SELECT search_id, shard, line_no, incident_number, short_description, list_index
FROM search_tickets
JOIN (
    SELECT shard, line_no, row_number() OVER (ORDER BY shard, line_no) - 1 AS list_index
    FROM search_index
    ANTI JOIN lookup_matches USING (shard, line_no)
    WHERE incident_number = '' OR incident_number NOT IN (SELECT incident_number FROM lookup_matches)
) USING (shard, line_no)
