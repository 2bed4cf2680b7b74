-- uses: report_week
SELECT
    date_received,
    count(lims_id) AS received,
    count(*) FILTER (test_result_cov = 'sample not tested') AS sample_not_tested,
    count(*) FILTER (test_result_cov = 'sars-cov2 positive') AS positive,
    count(*) FILTER (test_result_cov = 'sars-cov2 negative') AS negative,
    count(DISTINCT run_2) AS rerun,
    count(*) FILTER (turnaround_time > 0) AS pending,
    count(*) FILTER (test_result_cov = 'invalid sample') AS invalid,
    count(*) FILTER (test_result_cov = 'sars-cov2 inconclusive') AS inconclusive,
    count(lims_id) - count(test_result_cov) AS untested,
    received - sample_not_tested - positive - negative - invalid - inconclusive - untested AS other_result
FROM (SELECT DATE '2020-09-03' + range::INT AS date_received FROM range(8)) LEFT JOIN report_week USING (date_received)
GROUP BY date_received
