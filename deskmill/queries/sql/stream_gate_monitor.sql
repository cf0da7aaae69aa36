SELECT
    make_timestamp((floor(epoch(replied_at) / 3600)::BIGINT - hours_back) * 3600000000) AS window_start,
    count(*) AS replies,
    count(*) FILTER (quality_keep) AS kept,
    count(*) FILTER (NOT found) AS unparsed,
    avg(quality_score) AS mean_score
FROM (SELECT *, unnest(range(6)) AS hours_back FROM gate_calls)
GROUP BY window_start
