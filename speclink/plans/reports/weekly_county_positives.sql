-- uses: reportable_master
SELECT county, count(*) AS positive_tests
FROM reportable_master
WHERE test_result_cov = 'SARS-COV2 POSITIVE' AND date_received BETWEEN DATE '2020-09-04' AND DATE '2020-09-10'
GROUP BY ALL
