-- uses: first_positives
SELECT date_received, 'SARS-COV2 POSITIVE' AS test_result_cov, count(*) AS n
FROM first_positives
WHERE in_week
GROUP BY ALL
