-- uses: reportable_specimens
SELECT
    *,
    CASE test_result_cov
        WHEN 'sars-cov2 positive' THEN 1
        WHEN 'sars-cov2 inconclusive' THEN 2
        WHEN 'invalid sample' THEN 3
        WHEN 'sample not tested' THEN 4
        WHEN 'sars-cov2 negative' THEN 5
        WHEN 'UNRUN' THEN 6
    END AS display_rank
FROM (SELECT coalesce(test_result_cov, 'UNRUN') AS test_result_cov, count(*) AS n FROM reportable_specimens GROUP BY 1)
