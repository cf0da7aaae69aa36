SELECT lookup_id, incident_number, count(shard) OVER (PARTITION BY lookup_id) AS matches, shard, line_no, source_path
FROM lookup_matches
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY shard, line_no) = 1
