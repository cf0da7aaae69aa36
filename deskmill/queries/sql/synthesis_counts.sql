SELECT
    count(*) AS loaded,
    count(*) FILTER (quality_keep) AS kept,
    count(*) FILTER (NOT quality_keep) AS rejected,
    count(*) FILTER (quality_keep AND fate = 'qa_missing') AS qa_missing,
    count(*) FILTER (quality_keep AND fate = 'qa_unparsed') AS qa_unparsed,
    count(*) FILTER (quality_keep AND fate = 'qa_blank') AS qa_blank,
    count(*) FILTER (quality_keep AND fate = 'accepted') AS accepted
FROM record_fates
