SELECT CASE WHEN ends_with(shard, '.jsonl') THEN 1 ELSE 2 END AS poll, *
FROM search_tickets
