-- uses: report_week
SELECT
    list_name, lims_id, date_received, date_collected, test_result_cov, mrn, birth_date, last_name, first_name, county,
    submitter_name
FROM (
    SELECT 'positive' AS list_name, * FROM report_week WHERE test_result_cov = 'sars-cov2 positive'
    UNION ALL SELECT 'inconclusive', * FROM report_week WHERE test_result_cov = 'sars-cov2 inconclusive'
    UNION ALL SELECT 'invalid', * FROM report_week WHERE test_result_cov = 'invalid sample'
    UNION ALL SELECT 'rejected', * FROM report_week WHERE test_result_cov = 'sample not tested'
    UNION ALL SELECT 'rerun', * FROM report_week WHERE coalesce(run_2, run_3, run_4, run_5, run_6) IS NOT NULL
)
