-- uses: reportable_specimens
SELECT test_result_cov, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
FROM reportable_specimens
WHERE status = 'released'
GROUP BY test_result_cov
