SELECT
    threshold::INT AS threshold,
    count(*) FILTER (quality_score >= threshold) AS kept,
    count(*) FILTER (quality_score < threshold) AS rejected,
    count(*) FILTER (quality_score >= threshold AND fate = 'accepted') AS accepted,
    avg(quality_score) FILTER (quality_score >= threshold) AS mean_kept_score
FROM (SELECT *, unnest(range(0, 101, 5)) AS threshold FROM record_fates)
GROUP BY threshold
