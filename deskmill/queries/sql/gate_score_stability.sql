SELECT
    source_path,
    count(*) AS replies,
    min(quality_score) AS min_score,
    list(quality_score ORDER BY quality_score)[(count(*) + 1) // 2] AS median_score,
    max(quality_score) AS max_score,
    count(*) FILTER (quality_keep <> previous) AS flips,
    arg_max(quality_score, attempt) AS last_score
FROM (
    SELECT *, lag(quality_keep) OVER (PARTITION BY source_path ORDER BY attempt) AS previous
    FROM gate_calls
    WHERE found AND source_path IS NOT NULL
)
GROUP BY source_path
HAVING count(*) >= 2
