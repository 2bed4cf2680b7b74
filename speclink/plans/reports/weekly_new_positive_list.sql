-- uses: reportable_master
SELECT *
FROM reportable_master
WHERE test_result_cov = 'SARS-COV2 POSITIVE'
QUALIFY date_received BETWEEN DATE '2020-09-04' AND DATE '2020-09-10' AND row_number() OVER (
    PARTITION BY covid_id
    ORDER BY date_collected, lims_id, record_id, date_received, county, reportable_master
) = 1
