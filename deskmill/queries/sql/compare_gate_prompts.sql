SELECT
    lower(category) AS category,
    count(*) AS records,
    count(*) FILTER (gate >= 70 AND trial >= 70) AS both_keep,
    count(*) FILTER (gate >= 70 AND trial < 70) AS only_gate,
    count(*) FILTER (gate < 70 AND trial >= 70) AS only_trial,
    count(*) FILTER (gate < 70 AND trial < 70) AS neither,
    avg(gate) AS mean_gate_score,
    avg(trial) AS mean_trial_score,
    avg(abs(gate - trial)) AS mean_abs_change
FROM tidy_tickets
JOIN (
    SELECT
        source_path,
        max(quality_score) FILTER (stage = 'gate') AS gate,
        max(quality_score) FILTER (stage = 'gate_trial') AS trial
    FROM stream_latest_replies
    JOIN score_gate_replies USING (reply_id)
    GROUP BY source_path
    HAVING count(*) = 2
) USING (source_path)
GROUP BY 1
