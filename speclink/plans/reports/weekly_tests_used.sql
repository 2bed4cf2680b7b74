-- uses: report_week
SELECT date_approved, test_name, count(*) AS n
FROM report_week
WHERE test_result_cov <> 'sample not tested'
GROUP BY ALL
